"""Relational sources read over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    partitions: int,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of a numeric column.

    The column's bounds come from one small query; Spark's range predicates
    put rows below the first bound (and nulls) in the first range and rows
    above the last in the last, so every row is read exactly once.
    """
    opts = dict(options or {})
    bounds = (
        spark.read.format("jdbc")
        .options(**opts)
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load()
        .first()
    )
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").options(**opts).option("url", url).option("dbtable", table)
    if lo is None:
        return reader.load()
    return (
        reader.option("partitionColumn", column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(int(hi) + 1))
        .option("numPartitions", str(max(1, partitions)))
        .load()
    )


def read_query(spark: SparkSession, url: str, query: str, options: dict[str, str] | None = None) -> DataFrame:
    """Run ``query`` in the source database and return its rows.

    For parallel reads of a large result, pass the query as a derived table
    to :func:`read_table_in_ranges` instead.
    """
    return spark.read.format("jdbc").options(**(options or {})).option("url", url).option("query", query).load()
