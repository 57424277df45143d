"""Connected components of a graph given as links, however long its chains.

Alternates two steps (Kiveris et al., 2014): every node links its larger neighbours to
the least node it knows, then its smaller ones.  Chains shrink by half or more each
time, so a few rounds suffice.  The least neighbour is found by aggregation and joined
back; a node with very many links never has them gathered in one row or task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir

c = F.col


def _with_least(pairs: DataFrame) -> DataFrame:
    """Add to every pair the least among ``a`` and all its neighbours ``b``."""
    return pairs.join(pairs.groupBy("a").agg(F.min(F.least("a", "b")).alias("least")), "a")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node that has a link to another.

    Nulls link nothing.  Repeated links and links of a node to itself change nothing.
    """
    checkpoint_dir(links.sparkSession)
    known = links.select(c(a).alias("a"), c(b).alias("b")).where("a is not null and b is not null and a <> b")
    pairs = known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = _with_least(pairs.unionByName(pairs.select(c("b").alias("a"), c("a").alias("b"))))
        down = _with_least(both.where("b > a").select(c("b").alias("a"), c("least").alias("b")).distinct())
        pairs = down.select("a", c("least").alias("b")).unionByName(down.where("b <> least").select(c("b").alias("a"), c("least").alias("b"))).distinct().checkpoint()
        roots = pairs.select(c("b").alias("a")).distinct()
        if pairs.join(roots, "a", "left_semi").isEmpty():  # every link leads to a least node
            found = pairs.unionByName(roots.select("a", c("a").alias("b")))
            return found.select(c("a").alias("node"), c("b").alias("component"))
