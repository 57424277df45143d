"""Data-quality operators: key checks, column profiles and categorical levels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, and null if any key is null.

    Columns ``key_value`` (as text) and ``rows``.  Counting combines on each
    partition before the shuffle, so a key repeated very often stays cheap.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter((c("rows") > 1) | c(key).isNull()).select(
        c(key).cast("string").alias("key_value"), "rows"
    )


def missing_references(fact: DataFrame, column: str, dim: DataFrame, key: str) -> DataFrame:
    """Distinct non-null fact values that the dimension's key does not hold.

    Columns ``key_value`` and ``rows`` (fact rows with that value).  The fact
    is counted per value first, so the anti-join sees one row per value.
    """
    per_value = fact.filter(c(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    keys = dim.select(c(key).alias(column))
    return per_value.join(keys, column, "left_anti").select(c(column).cast("string").alias("key_value"), "rows")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Type, non-null count and row count of every column, from one aggregate pass.

    The text ``NULL`` and empty strings count as values; only real nulls do not.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            c(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e"), "_rows").select(
        F.lit(table_name).alias("table_name"),
        "e.column_name",
        "e.data_type",
        c("e.non_null").cast("bigint").alias("non_null"),
        c("_rows").cast("bigint").alias("rows"),
    )


def column_levels(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Distinct values and their row counts for each listed column, in one pass.

    The columns are unpivoted to (column, value) pairs and counted together;
    null is a level of its own and booleans read ``true``/``false``.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(col).alias("column_name"), c(col).cast("string").alias("value")) for col in columns])
        ).alias("p")
    ).select("p.column_name", "p.value")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "column_name", "value", "rows"
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union frames with the same columns by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations_across(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Primary-key violations of several tables in one aggregation.

    Each table contributes ``(table_name, key_value)`` rows; one grouping
    counts them all.  Columns ``table_name, key_value, rows``.
    """
    keys = union_all(
        [df.select(F.lit(name).alias("table_name"), c(key).cast("string").alias("key_value")) for name, df, key in tables]
    )
    counts = keys.groupBy("table_name", "key_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter((c("rows") > 1) | c("key_value").isNull())


def missing_references_across(fact: DataFrame, references: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Foreign-key violations of several fact columns with one pass over the fact.

    The fact's key columns are unpivoted to ``(column_name, key_value)`` and
    counted with map-side combining, then anti-joined to the union of the
    dimensions' keys tagged with the same column name.  Nulls never violate.
    Columns ``column_name, key_value, rows``.
    """
    values = fact.select(
        F.explode(
            F.array(*[F.struct(F.lit(col).alias("column_name"), c(col).cast("string").alias("key_value")) for col, _, _ in references])
        ).alias("v")
    ).select("v.*").filter(c("key_value").isNotNull())
    per_value = values.groupBy("column_name", "key_value").agg(F.count(F.lit(1)).alias("rows"))
    held = union_all(
        [dim.select(F.lit(col).alias("column_name"), c(key).cast("string").alias("key_value")) for col, dim, key in references]
    )
    return per_value.join(held, ["column_name", "key_value"], "left_anti")
