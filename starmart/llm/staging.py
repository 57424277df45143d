"""Intermediate tables in the cluster's shared folder, and joins that broadcast only what is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir, new_run_id

#: Largest table, in rows of a few short columns, that a join may broadcast.
BROADCAST_ROWS = 500_000


def staged(df: DataFrame, label: str, options: dict[str, int] | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the written table.

    ``options`` go to the Parquet writer.

    Later jobs then read a file every executor can reach instead of repeating
    the work, also after executors are lost.  The files stay until the folder's
    own retention removes them, because the returned table is read lazily.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{new_run_id()}"
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_or_plain(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    Beyond the bound the join shuffles both sides and adaptive execution splits
    skewed keys.  Pass a staged table: it is counted here.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
