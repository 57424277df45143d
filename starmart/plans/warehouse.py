"""Loading the star into the warehouse, checking its keys and answering the
business questions over the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.quality import key_violations_across, missing_references_across, union_all
from starmart.plans import business
from starmart.plans.star import CLEANERS, PublishedStar, RawStar, Star
from starmart.schemas import FOREIGN_KEYS, STAR_TABLES
from starmart.sources.sinks import write_new_table
from starmart.sources.versions import publish_tables, read_table

c = F.col

PRIMARY_KEYS = {name: key for name, _, key in STAR_TABLES if key}


def cleaned_tables(raw: RawStar, names: list[str]) -> dict[str, DataFrame]:
    """The named star tables and, under ``rejected/``, the rows that left each with their reason."""
    cleaned = {name: raw.cleaned(name) for name in names}
    return {name: c.kept for name, c in cleaned.items()} | {f"rejected/{name}": c.rejected for name, c in cleaned.items()}


def load_table(spark: SparkSession, raw: RawStar, root: str, name: str) -> DataFrame:
    """Clean one source, publish the table with its rejects, and return the published table."""
    return read_table(spark, root, name, publish_tables(cleaned_tables(raw, [name]), root))


def count_rows(tables: dict[str, DataFrame]) -> dict[str, int]:
    """The number of rows of each table, all counted in one job."""
    tagged = [df.select(F.lit(name).alias("name")) for name, df in tables.items()]
    counted = union_all(tagged).groupBy("name").count().collect()
    return dict.fromkeys(tables, 0) | {row.name: row["count"] for row in counted}


def load_warehouse(spark: SparkSession, raw: RawStar, root: str) -> DataFrame:
    """Clean all six sources, publish the star and its rejects, and report row counts.

    All tables become visible together; a rerun replaces them.  Key violations do
    not stop the load.  Returns ``table_name, rows_in, rows_out, rows_rejected``,
    counted in what was written.
    """
    star = PublishedStar(spark, root, publish_tables(cleaned_tables(raw, list(CLEANERS)), root))
    rows_in = count_rows({name: raw.raw(source) for name, (source, _) in CLEANERS.items()})
    rows_out = count_rows({name: star.table(name) for name in CLEANERS})
    stats = [(name, rows_in[name], rows_out[name], rows_in[name] - rows_out[name]) for name in CLEANERS]
    return spark.createDataFrame(stats, "table_name string, rows_in bigint, rows_out bigint, rows_rejected bigint")


def _primary_key_violations(star: Star) -> DataFrame:
    return key_violations_across([(t, star.table(t), k) for t, k in PRIMARY_KEYS.items()])


def _foreign_key_violations(star: Star) -> DataFrame:
    return missing_references_across(star.orders, [(col, star.table(dim), col) for col, dim in FOREIGN_KEYS])


def check_primary_keys(star: Star) -> DataFrame:
    """Key values breaking uniqueness or non-nullness in the five dimensions."""
    return _primary_key_violations(star).select("table_name", "key_value", "rows")


def check_foreign_keys(star: Star) -> DataFrame:
    """Fact key values with no matching dimension row; nulls never violate."""
    return _foreign_key_violations(star).select("column_name", "key_value", "rows")


def conform_star(star: Star) -> DataFrame:
    """Violations per constraint: five primary and five foreign keys, ten rows.

    Both checks are single passes (one aggregation over the dimensions' keys,
    one over the fact's key columns); a constraint without violations gets
    zeros from the small list of constraints.
    """
    spark = star.orders.sparkSession
    constraints = spark.createDataFrame(
        [("primary", t, k) for t, k in sorted(PRIMARY_KEYS.items())]
        + [("foreign", "orders_table", col) for col, _ in FOREIGN_KEYS],
        "constraint_kind string, table_name string, column_name string",
    )
    pk = _primary_key_violations(star).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rows").alias("r")
    ).select(F.lit("primary").alias("constraint_kind"), "table_name", "n", "r")
    fk = _foreign_key_violations(star).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rows").alias("r")
    ).select(F.lit("foreign").alias("constraint_kind"), F.col("column_name").alias("fk_column"), "n", "r")
    out = constraints.join(F.broadcast(pk), ["constraint_kind", "table_name"], "left").join(
        F.broadcast(fk),
        (constraints["constraint_kind"] == fk["constraint_kind"]) & (constraints["column_name"] == fk["fk_column"]),
        "left",
    )
    return out.select(
        constraints["constraint_kind"],
        constraints["table_name"],
        constraints["column_name"],
        F.coalesce(pk["n"], fk["n"], F.lit(0)).cast("bigint").alias("violating_values"),
        F.coalesce(pk["r"], fk["r"], F.lit(0)).cast("bigint").alias("violating_rows"),
    )


def sink_users(spark: SparkSession, raw: RawStar, root: str) -> DataFrame:
    """Write ``dim_users`` as a new table; fails, leaving it unchanged, if it exists."""
    rows = write_new_table(raw.users, f"{root.rstrip('/')}/dim_users")
    return spark.createDataFrame([("dim_users", rows)], "table_name string, rows_written bigint")


def business_questions_report(spark: SparkSession, root: str) -> DataFrame:
    """Answer the nine questions over the star published under ``root``.

    The answers are published together as tables ``answers/<question>``, each in its
    stated order (answers are small, so each is one ordered file).
    Returns ``question, result_rows``.
    """
    star = PublishedStar(spark, root)
    answers = {f"answers/{question}": answer(star).coalesce(1) for question, answer in business.QUESTIONS.items()}
    version = publish_tables(answers, root)
    rows = count_rows({question: read_table(spark, root, f"answers/{question}", version) for question in business.QUESTIONS})
    return spark.createDataFrame(list(rows.items()), "question string, result_rows bigint")
