"""Audits of the raw deliveries: repeats, late and redelivered rows, unreadable
dates, weight notations, rejected rows and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import parse_date, weight_notation
from starmart.operators.ordering import previous_in_order
from starmart.operators.quality import column_levels, profile_columns, union_all
from starmart.plans.business import epoch_seconds
from starmart.plans.cleaning import SALE_TIME_COLUMNS, clean_sale_time_rows
from starmart.plans.star import CLEANERS, RawStar
from starmart.schemas import RAW_SCHEMAS
from starmart.session import checkpoint_dir

c = F.col


def duplicate_order_rows(orders_raw: DataFrame) -> DataFrame:
    """Raw order rows that occur more than once, equal in every column (nulls equal)."""
    per_row = orders_raw.groupBy(*orders_raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.filter(c("copies") > 1).select("level_0", "index", "copies")


def redelivered_sale_times(sale_times_raw: DataFrame) -> DataFrame:
    """Sales whose cleaned sale-time row was delivered in more than one file row.

    Two grouping passes, both combining map-side: first per sale and distinct
    cleaned content, then per sale, so no group is ever collected.
    """
    rows = clean_sale_time_rows(sale_times_raw, keep_source=True).kept.filter(c("date_uuid").isNotNull())
    content = [x for x in SALE_TIME_COLUMNS if x != "date_uuid"]
    per_version = rows.groupBy("date_uuid", *content).agg(
        F.count(F.lit(1)).alias("n"), F.min("source_file").alias("lo"), F.max("source_file").alias("hi")
    )
    per_sale = per_version.groupBy("date_uuid").agg(
        F.sum("n").alias("deliveries"),
        F.min("lo").alias("first_file"),
        F.max("hi").alias("last_file"),
        (F.count(F.lit(1)) > 1).alias("conflicting"),
    )
    return per_sale.filter(c("deliveries") > 1).select(
        "date_uuid", c("deliveries").cast("bigint").alias("deliveries"), "first_file", "last_file", "conflicting"
    )


def late_sale_times(sale_times_raw: DataFrame) -> DataFrame:
    """Sale-time rows older than the newest sale of an earlier file.

    Files arrive in ascending name order.  The newest moment per file is a
    small summary (one row per file); a running maximum over earlier files
    is joined back to the rows of each file.
    """
    rows = clean_sale_time_rows(sale_times_raw, keep_source=True).kept
    per_file = rows.groupBy("source_file").agg(F.max("sale_moment").alias("newest"))
    earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    bar = per_file.select("source_file", F.max("newest").over(earlier).alias("newest_before"))
    joined = rows.join(bar, "source_file").filter(c("sale_moment") < c("newest_before"))
    return joined.select(
        "source_file",
        "row_key",
        "date_uuid",
        "sale_moment",
        F.timestamp_diff("SECOND", c("sale_moment"), c("newest_before")).alias("lateness_seconds"),
    )


def previous_sale_gaps(sale_times: DataFrame) -> DataFrame:
    """Each sale moment with the previous moment overall and the gap in seconds.

    Ties on a moment are broken by the other columns, so one row of a group
    of equal moments gets the latest earlier moment and the rest a gap of 0.
    """
    moments = sale_times.select(
        "date_uuid",
        "year",
        F.make_timestamp_ntz(
            c("year").cast("int"), c("month").cast("int"), c("day").cast("int"),
            F.substring("timestamp", 1, 2).cast("int"), F.substring("timestamp", 4, 2).cast("int"),
            F.substring("timestamp", 7, 2).cast("int"),
        ).alias("sale_moment"),
        "month", "day", "timestamp", "time_period",
    ).withColumn("_t", epoch_seconds(c("sale_moment")))
    shifted = previous_in_order(moments, "_t", ["date_uuid", "month", "day", "timestamp", "time_period", "year"], "_prev")
    previous_moment = F.timestamp_add("SECOND", c("_prev"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return shifted.select(
        "date_uuid",
        "year",
        "sale_moment",
        previous_moment.alias("previous_moment"),
        (c("_t") - c("_prev")).alias("gap_seconds"),
    )


# Raw date columns audited for unreadable values: table, column, day first.
DATE_COLUMNS = [
    ("legacy_users", "date_of_birth", False),
    ("legacy_users", "join_date", False),
    ("store_details", "opening_date", False),
    ("products", "date_added", False),
    ("card_details", "date_payment_confirmed", True),
]


def unparseable_dates(star: RawStar) -> DataFrame:
    """Raw date texts no accepted layout reads, per table and column, with row counts."""
    frames = []
    for table, column, day_first in DATE_COLUMNS:
        raw = star.raw(table).select(c(column).alias("raw_value"))
        bad = raw.filter(c("raw_value").isNotNull() & parse_date(c("raw_value"), day_first).isNull())
        frames.append(
            bad.groupBy("raw_value").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "rows"
            )
        )
    return union_all(frames)


def weight_notation_mix(products_raw: DataFrame) -> DataFrame:
    """Catalogue lines per weight notation, ``unknown`` and ``missing`` included."""
    return products_raw.groupBy(weight_notation(c("weight")).alias("notation")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def rejects_by_rule(star: RawStar) -> DataFrame:
    """Rows each cleaning rule removed, per source table.

    Sale-time rows that collapse into an identical earlier delivery are
    counted under ``collapsed_repeat``.
    """
    frames = []
    for name, (source, _) in CLEANERS.items():
        rejected = star.cleaned(name).rejected
        frames.append(
            rejected.groupBy(c("reject_reason").alias("rule")).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(source).alias("table_name"), "rule", "rows"
            )
        )
    kept_rows = clean_sale_time_rows(star.raw("date_details")).kept
    repeats = kept_rows.groupBy(*SALE_TIME_COLUMNS).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(c("n") - 1), F.lit(0)).alias("rows")
    )
    frames.append(
        repeats.filter(c("rows") > 0).select(
            F.lit("date_details").alias("table_name"), F.lit("collapsed_repeat").alias("rule"), "rows"
        )
    )
    return union_all(frames)


def profile_raw_tables(star: RawStar) -> DataFrame:
    """Type, non-null count and row count of every column of the six raw sources."""
    return union_all([profile_columns(star.raw(t), t) for t in RAW_SCHEMAS])


# Categorical columns of the clean star, per table.
CATEGORICAL_COLUMNS = {
    "dim_users": ["country", "country_code"],
    "dim_card_details": ["card_provider"],
    "dim_store_details": ["continent", "store_type", "country_code"],
    "dim_products": ["category", "still_available"],
    "dim_date_times": ["time_period"],
}


def category_levels(star: RawStar) -> DataFrame:
    """Levels of each categorical column of the clean star with row counts."""
    return union_all([column_levels(star.table(t), t, cols) for t, cols in CATEGORICAL_COLUMNS.items()])


#: Raw columns whose values come from short lists.
LISTED_COLUMNS = {
    "legacy_users": ["country", "country_code"],
    "card_details": ["card_provider"],
    "store_details": ["continent", "store_type", "country_code"],
    "products": ["category", "removed"],
    "date_details": ["time_period"],
}
#: A misspelling differs from the right value in so many characters at most, and is so many times rarer at least.
MAX_EDITS, RARER = 2, 10


def _pieces(value: Column, length: Column, shifts: range) -> Column:
    """Parts of ``value`` that a text of ``length`` characters shares with it unless more than ``MAX_EDITS`` edits lie between.

    A text is cut into one piece more than there may be edits, so one piece at least stays whole.
    In the other text it stands up to ``MAX_EDITS`` places further left or right.
    """
    count = F.least(length, F.lit(MAX_EDITS + 1))
    start = lambda k: F.floor(length * k / count).cast("int")
    cut = lambda k: F.transform(
        F.filter(F.array(*map(F.lit, shifts)), lambda by: start(k) + by >= 0),
        lambda by: F.struct(length.alias("length"), k.alias("piece"), F.substring(value, start(k) + by + 1, start(k + 1) - start(k)).alias("part")),
    )
    return F.flatten(F.transform(F.sequence(F.lit(0), count - 1), cut))


def suggest_category_repairs(star: RawStar) -> DataFrame:
    """A correction for every value of a listed column that looks like a misspelling of a much more frequent one.

    Values are compared only if they share a piece in nearly the same place, so junk that is
    different in every row costs no comparison with every other value.
    """
    levels = union_all([column_levels(star.raw(table), table, columns) for table, columns in LISTED_COLUMNS.items()])
    checkpoint_dir(levels.sparkSession)
    levels = levels.where("length(value) > 1").checkpoint()
    column = ["table_name", "column_name"]
    right = levels.where(c("rows") >= RARER).select(*column, c("value").alias("suggestion"), c("rows").alias("frequency"))
    right = right.select("*", F.explode(_pieces(c("suggestion"), F.length("suggestion"), range(1))).alias("shared"))
    lengths = F.sequence(F.greatest(F.length("value") - MAX_EDITS, F.lit(2)), F.length("value") + MAX_EDITS)
    shifts = range(-MAX_EDITS, MAX_EDITS + 1)
    probes = levels.select("*", F.explode(F.array_distinct(F.flatten(F.transform(lengths, lambda length: _pieces(c("value"), length, shifts))))).alias("shared"))
    pairs = probes.join(right, [*column, "shared"]).where(c("frequency") >= RARER * c("rows"))
    distance = F.levenshtein("value", "suggestion", MAX_EDITS)
    likely = pairs.withColumn("distance", distance).where((c("distance") > 0) & (c("distance") < F.least(F.length("value"), F.length("suggestion"))))
    best = likely.groupBy(*column, "value", "rows").agg(F.min(F.struct("distance", (-c("frequency")).alias("order"), "suggestion")).alias("best"))
    return best.select(*column, "value", "rows", "best.suggestion", "best.distance")
