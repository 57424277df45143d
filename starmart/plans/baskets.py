"""Products bought together: the most frequent product pairs in baskets.

A basket is the fact rows sharing one ``date_uuid``.  Counting every pair in
every basket is quadratic in basket size, and one basket may be huge, so the
job counts pairs only among the ``K`` products found in the most baskets and
proves the result exact:

* a pair's basket count is at most the basket count of either product, so
  any pair with a product outside the candidates counts at most ``s_out``,
  the largest basket count of a product left out;
* if the ``k``-th best candidate pair counts strictly more than ``s_out``, no
  pair outside can reach the top ``k``, and the answer is exact;
* otherwise ``K`` doubles and the count is repeated, ending at the latest
  when every product is a candidate.

Each basket contributes at most ``K * (K - 1) / 2`` candidate pairs, however
large it is, and the candidate list (``K`` product codes) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.star import Star

c = F.col

# First number of candidate products; doubled until the result is proven exact.
INITIAL_CANDIDATES = 1024


def basket_products(orders: DataFrame) -> DataFrame:
    """Distinct (basket, product) pairs; combining map-side keeps hot baskets cheap."""
    return (
        orders.filter(c("date_uuid").isNotNull() & c("product_code").isNotNull())
        .select("date_uuid", "product_code")
        .distinct()
    )


def product_support(incidence: DataFrame) -> DataFrame:
    """Baskets per product, ranked (1 = most baskets, ties by product code)."""
    support = incidence.groupBy("product_code").agg(F.count(F.lit(1)).alias("support"))
    rank = Window.orderBy(c("support").desc(), c("product_code"))
    return support.withColumn("rank", F.row_number().over(rank))


def candidate_pair_counts(incidence: DataFrame, candidates: DataFrame) -> DataFrame:
    """Basket counts of pairs of candidate products (``product_a < product_b``)."""
    kept = incidence.join(F.broadcast(candidates.select("product_code")), "product_code")
    per_basket = kept.groupBy("date_uuid").agg(F.array_sort(F.collect_list("product_code")).alias("items"))
    pairs = per_basket.select(
        F.explode(
            F.flatten(
                F.transform(
                    c("items"),
                    lambda a, i: F.transform(
                        F.slice(c("items"), i + 2, F.greatest(F.size(c("items")) - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("product_a"), b.alias("product_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.product_a", "p.product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))


def frequent_product_pairs(star: Star, k: int = 20, initial_candidates: int = INITIAL_CANDIDATES) -> DataFrame:
    """The ``k`` product pairs found together in the most baskets, exactly.

    Ordered by baskets descending, then ``product_a`` and ``product_b``
    ascending (binary text order), which also settles ties at the cut.
    """
    incidence = basket_products(star.orders)
    # One row per product: bounded by the catalogue, kept for the rounds below
    # (recomputed from its lineage if an executor holding it is lost).
    support = product_support(incidence).cache()
    products = support.count()
    size = max(2, initial_candidates)
    while True:
        candidates = support.filter(c("rank") <= size)
        top = (
            candidate_pair_counts(incidence, candidates)
            .orderBy(c("baskets").desc(), c("product_a"), c("product_b"))
            .limit(k)
        )
        if size >= products:
            return top
        kth = top.agg(F.count(F.lit(1)).alias("n"), F.min("baskets").alias("least")).first()
        left_out = support.filter(c("rank") == size + 1).select("support").first()
        if kth["n"] == k and left_out is not None and kth["least"] > left_out["support"]:
            return top
        size *= 2
