"""Add deliveries of the raw sources to the published star, and take them back out.

Each delivery is cleaned on its own into folders of its own; the published tables are
the folders of all deliveries together.  So adding or withdrawing one moves no
rows of the others.  Only sale times, of which equal ones appear once, are compared
between deliveries.  The version that names the folders also lists the deliveries:
a job that stops midway has changed nothing, and a repeated one changes nothing more.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.cleaning import SALE_TIME_COLUMNS
from starmart.plans.star import CLEANERS, RawStar
from starmart.plans.warehouse import cleaned_tables, count_rows
from starmart.sources.versions import Version, current_version, read_table, switch_version, write_tables

TIMES = "dim_date_times"
#: All distinct sale times of a delivery, also those that an earlier one brought.
DELIVERED = f"delivered/{TIMES}"


def _row_counts(spark: SparkSession, root: str, version: Version) -> dict[str, int]:
    held = {name: read_table(spark, root, name, version) for name in CLEANERS if version.tables.get(name)}
    return dict.fromkeys(CLEANERS, 0) | (count_rows(held) if held else {})


def _joined(version: Version, deliveries: dict[str, dict[str, list[str]]]) -> Version:
    """The version after ``version`` whose tables are the folders of ``deliveries``."""
    tables = {name: folders for name, folders in version.tables.items() if name not in CLEANERS and not name.startswith(("rejected/", "delivered/"))}
    for parts in deliveries.values():
        for name, folders in parts.items():
            tables[name] = tables.get(name, []) + folders
    return replace(version, number=version.number + 1, tables=tables, deliveries=deliveries)


def _new_times(spark: SparkSession, root: str, version: Version, delivered: DataFrame) -> DataFrame:
    """The delivered sale times that no published one equals in all columns."""
    if not version.tables.get(TIMES):
        return delivered
    months = F.broadcast(delivered.select("year", "month").distinct())  # a few hundred at most
    published = read_table(spark, root, TIMES, version).select(*SALE_TIME_COLUMNS).join(months, ["year", "month"], "left_semi")
    return delivered.subtract(published.select(*SALE_TIME_COLUMNS))


def apply_delivery(spark: SparkSession, root: str, delivery: str, raw: RawStar) -> DataFrame:
    """Add the cleaned rows of ``raw`` to the published star under the name ``delivery``.

    Only the delivery's own raw rows are cleaned; rejected rows are added to the rejects
    with their reason.  Each table then holds what one load of all deliveries would
    give.  A delivery that is in the star already changes nothing.  The star must
    have been built by deliveries.  Returns ``table_name, rows_before, rows_added, rows_after``.
    """
    root = root.rstrip("/")
    before = after = current_version(spark, root)
    if delivery not in before.deliveries:
        if not before.deliveries and any(name in before.tables for name in CLEANERS):
            raise ValueError(f"the star in {root} was not built by deliveries")
        frames = cleaned_tables(raw, list(CLEANERS))
        written = write_tables({DELIVERED if name == TIMES else name: df for name, df in frames.items()}, root)
        delivered = read_table(spark, root, DELIVERED, Version(tables=written))
        written |= write_tables({TIMES: _new_times(spark, root, before, delivered)}, root)
        after = _joined(before, before.deliveries | {delivery: written})
        switch_version(spark, root, after)
    rows, now = _row_counts(spark, root, before), _row_counts(spark, root, after)
    return spark.createDataFrame([(name, rows[name], now[name] - rows[name], now[name]) for name in CLEANERS], "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


def withdraw_delivery(spark: SparkSession, root: str, delivery: str) -> DataFrame:
    """Take a delivery's rows and rejects back out of the published star.

    Sale times that a remaining delivery brought too stay, once.  They are found among
    the cleaned rows of the deliveries; no raw row is read.  Withdrawing a delivery that is not
    in the star changes nothing.  Returns ``table_name, rows_before, rows_removed, rows_after``.
    """
    root = root.rstrip("/")
    before = after = current_version(spark, root)
    if delivery in before.deliveries:
        stay = {name: dict(parts) for name, parts in before.deliveries.items() if name != delivery}
        own = read_table(spark, root, TIMES, Version(tables=before.deliveries[delivery])).select(*SALE_TIME_COLUMNS)
        if stay:
            rest = [read_table(spark, root, DELIVERED, Version(tables=parts)).select(*SALE_TIME_COLUMNS, F.lit(name).alias("delivery")) for name, parts in stay.items()]
            again = reduce(DataFrame.unionByName, rest).groupBy(*SALE_TIME_COLUMNS).agg(F.min("delivery").alias("delivery"))
            same = reduce(lambda a, b: a & b, (F.col(f"a.{name}").eqNullSafe(F.col(f"o.{name}")) for name in SALE_TIME_COLUMNS))
            kept = write_tables({"kept-times": again.alias("a").join(own.alias("o"), same, "left_semi")}, root)
            held = read_table(spark, root, "kept-times", Version(tables=kept))
            for (name,) in held.select("delivery").distinct().collect():  # at most one row per delivery
                part = write_tables({TIMES: held.where(F.col("delivery") == name).drop("delivery")}, root)
                stay[name][TIMES] = stay[name][TIMES] + part[TIMES]
        after = _joined(before, stay)
        switch_version(spark, root, after)
    rows, now = _row_counts(spark, root, before), _row_counts(spark, root, after)
    return spark.createDataFrame([(name, rows[name], rows[name] - now[name], now[name]) for name in CLEANERS], "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")
