"""Publish the star with its primary and foreign keys enforced.

Rows that break a key go to a quarantine table with the constraints they break.  The
written tables are checked again before they become visible, all at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.quality import missing_references_across
from starmart.plans.star import CLEANERS, PublishedStar, Star
from starmart.plans.warehouse import PRIMARY_KEYS, conform_star, count_rows
from starmart.schemas import FOREIGN_KEYS
from starmart.sources.versions import Version, publish_written, read_table, write_tables

c = F.col
BROKEN = "broken_constraints"


class ConstraintsBroken(RuntimeError):
    """Written tables still break a key, so they were not published."""


def _written(rows: DataFrame, root: str, name: str) -> DataFrame:
    """``rows`` written once, without publishing them.

    Unlike a checkpoint, the files tell Spark how many bytes they hold, so a short list
    of keys is broadcast to the table it is joined with and a long one is not.
    """
    return read_table(rows.sparkSession, root, name, Version(tables=write_tables({name: rows}, root)))


def split_by_primary_key(rows: DataFrame, key: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Rows with distinct non-null keys, and the further rows that share one of these keys.

    Of the rows that share a key one is kept.  Keys are counted with map-side
    combining and only rows with repeated keys are compared as a whole, so a key that
    many rows share loads no single task.  Those rows and the choice among them are
    fixed once, so that every row ends up on one side.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    repeated = _written(counts.where((c("n") > 1) & c(key).isNotNull()).select(key), root, "repeated-keys")
    filled = rows.where(c(key).isNotNull())
    if repeated.isEmpty():
        return filled, rows.where(F.lit(False))
    single = filled.join(repeated, key, "left_anti").select(rows.columns)
    sharing = _written(rows.join(repeated, key, "left_semi").select(rows.columns), root, "sharing-keys")
    first = _written(sharing.dropDuplicates([key]), root, "first-of-keys")
    return single.unionByName(first), sharing.exceptAll(first)


def _left_out(rows: DataFrame, doubles: DataFrame, key: str, constraint: str) -> DataFrame:
    """The rows that are not kept, with the constraint they break."""
    nulls = rows.where(c(key).isNull())
    return doubles.withColumn(BROKEN, F.array(F.lit(f"{constraint} unique"))).unionByName(nulls.withColumn(BROKEN, F.array(F.lit(f"{constraint} not null"))))


def with_broken_references(star: Star, root: str) -> DataFrame:
    """The fact with the foreign keys that each row breaks; nulls break none.

    The values that no dimension holds come from one pass over the fact's keys.  Only
    columns that have such values are joined, by broadcast where their list is small.
    """
    references = [(column, star.table(dim), column) for column, dim in FOREIGN_KEYS]
    missing = _written(missing_references_across(star.orders, references).select("column_name", "key_value"), root, "missing-keys")
    rows, flags = star.orders, []
    affected = {row.column_name for row in missing.select("column_name").distinct().collect()}  # five at most
    for column, dim in FOREIGN_KEYS:
        if column in affected:
            values = missing.where(c("column_name") == column).select(c("key_value").alias(f"_no_{column}"))
            rows = rows.join(values, c(column) == c(f"_no_{column}"), "left")
            flags.append(F.when(c(f"_no_{column}").isNotNull(), F.lit(f"orders_table.{column} references {dim}")))
    broken = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
    return rows.select(*star.orders.columns, broken.alias(BROKEN))


def enforce_star_keys(spark: SparkSession, star: Star, root: str) -> DataFrame:
    """Publish the six tables of ``star`` without the rows that break a key.

    Of dimension rows that share a key one stays; fact rows stay if all their non-null
    keys are in the dimensions.  The other rows are published as ``quarantined/<table>``.
    Returns ``table_name, rows_in, rows_out, rows_quarantined``.
    """
    root = root.rstrip("/")
    # Written once as loaded: the passes below read only the columns they need and clean nothing again.
    loaded = PublishedStar(spark, root, Version(tables=write_tables({name: star.table(name) for name in CLEANERS}, root)))
    tables = {}
    for name, key in PRIMARY_KEYS.items():
        tables[name], doubles = split_by_primary_key(loaded.table(name), key, root)
        tables[f"quarantined/{name}"] = _left_out(loaded.table(name), doubles, key, f"{name}.{key}")
    facts = with_broken_references(loaded, root)
    tables |= {"orders_table": facts.where(F.size(BROKEN) == 0).drop(BROKEN), "quarantined/orders_table": facts.where(F.size(BROKEN) > 0)}
    written = write_tables(tables, root)
    kept = PublishedStar(spark, root, Version(tables=written))
    broken = conform_star(kept).where("violating_rows > 0").collect()  # ten rows at most
    if broken:
        raise ConstraintsBroken(f"{[(row.table_name, row.column_name) for row in broken]}")
    result = PublishedStar(spark, root, publish_written(spark, root, written))
    rows_out = count_rows({name: result.table(name) for name in CLEANERS})
    left_out = count_rows({name: result.table(f"quarantined/{name}") for name in CLEANERS})
    stats = [(name, rows_out[name] + left_out[name], rows_out[name], left_out[name]) for name in CLEANERS]
    return spark.createDataFrame(stats, "table_name string, rows_in bigint, rows_out bigint, rows_quarantined bigint")
