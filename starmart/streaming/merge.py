"""Merging sale-time deliveries into the date-times dimension by ``date_uuid``.

Deliveries are ordered by file name, then by row key as a number; for each
sale the last delivery wins.  A table beside the dimension keeps that order key,
so re-merging a file already merged changes nothing.  The merge is one
aggregation (the greatest record by order key, combined on each partition
before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.cleaning import SALE_TIME_COLUMNS, clean_sale_time_rows
from starmart.sources.versions import Version, current_version, publish_tables, read_table, write_tables

c = F.col
ORDER_COLUMNS = ["_source_file", "_row_order"]


def _as_versions(raw: DataFrame) -> DataFrame:
    kept = clean_sale_time_rows(raw, keep_source=True).kept
    return kept.select(
        *SALE_TIME_COLUMNS,
        c("source_file").alias("_source_file"),
        c("row_key").try_cast("bigint").alias("_row_order"),
    )


def merge_sale_times(spark: SparkSession, raw_files: DataFrame, root: str, name: str = "dim_date_times") -> DataFrame:
    """Merge raw sale-time rows into the published table ``name``; returns the merged table.

    Rejected rows change nothing.  The table is created on first merge; rows that
    another job loaded count as delivered before all files.  The table keeps its six
    columns; ``{name}_deliveries`` holds each sale's last delivery and becomes visible
    with it.  Sales without a ``date_uuid`` count as one sale.
    """
    incoming = _as_versions(raw_files)
    published = current_version(spark, root)
    if name in published.tables:
        known = read_table(spark, root, name, published).select(*SALE_TIME_COLUMNS)
        if f"{name}_deliveries" in published.tables:
            last = read_table(spark, root, f"{name}_deliveries", published).withColumnRenamed("date_uuid", "_delivered")
            known = known.join(last, c("date_uuid").eqNullSafe(c("_delivered")), "left").drop("_delivered")
        else:
            known = known.withColumns({"_source_file": F.lit(None).cast("string"), "_row_order": F.lit(None).cast("bigint")})
        incoming = incoming.unionByName(known)
    record = F.struct(*[c(x) for x in ORDER_COLUMNS + SALE_TIME_COLUMNS])
    merged = write_tables({"merged": incoming.groupBy("date_uuid").agg(F.max(record).alias("r")).select("r.*")}, root)
    # One written result holds the columns of both tables, so they can't differ.
    latest = read_table(spark, root, "merged", Version(tables=merged))
    version = publish_tables({name: latest.select(*SALE_TIME_COLUMNS), f"{name}_deliveries": latest.select("date_uuid", *ORDER_COLUMNS)}, root)
    return read_table(spark, root, name, version)
