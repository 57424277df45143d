"""Sales that contradict another source or each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import sale_moment
from starmart.functions.places import great_circle_km, is_on_globe
from starmart.operators.ordering import previous_of_key
from starmart.plans.measures import sale_date
from starmart.plans.star import Star
from starmart.sources.versions import publish_tables

c = F.col


#: No card travels faster between two stores.
MAX_KM_PER_HOUR = 1000


def impossible_card_journeys(star: Star) -> DataFrame:
    """Uses of a payment card too soon after its use at a store far away.

    One row per stop that the card could reach from the one before only at more than
    ``MAX_KM_PER_HOUR``; at equal moments, at any other place.
    """
    moment = sale_moment(c("year"), c("month"), c("day"), c("timestamp"))
    stores = star.stores.where(is_on_globe(c("latitude"), c("longitude"))).select("store_code", "latitude", "longitude").distinct()
    used = star.orders.where("card_number is not null").select("card_number", "date_uuid", "store_code").distinct()
    stops = (
        used.join(stores, "store_code").join(star.sale_times.select("date_uuid", moment.alias("sale_moment")), "date_uuid")
        .select("card_number", "sale_moment", "store_code", "latitude", "longitude").distinct()
    )
    found = previous_of_key(stops, "card_number", ["sale_moment", "store_code", "latitude", "longitude"])
    before = c("previous")
    distance = great_circle_km(before["latitude"], before["longitude"], c("latitude"), c("longitude"))
    hours = F.timestamp_diff("SECOND", before["sale_moment"], c("sale_moment")) / 3600
    moved = (before["latitude"] != c("latitude")) | (before["longitude"] != c("longitude"))
    return found.withColumns({"distance_km": distance, "hours": hours}).where(moved & ((c("hours") == 0) | (c("distance_km") > MAX_KM_PER_HOUR * c("hours")))).select(
        *stops.columns, before["sale_moment"].alias("previous_moment"), before["store_code"].alias("previous_store_code"), "distance_km"
    )


def last_day_of_expiry(expiry: Column) -> Column:
    """The last day of a month given as MM/YY; null for any other text."""
    month, year = F.substring(expiry, 1, 2).try_cast("int"), F.substring(expiry, 4, 2).try_cast("int")
    return F.when(expiry.rlike(r"\A(0[1-9]|1[0-2])/[0-9]{2}\z"), F.last_day(F.make_date(year + 2000, month, F.lit(1))))


# Rule, table, key, the table's date, and whether that is the expiry, after which no sale may come (before the others).
RULES = [
    ("before_store_opened", "dim_store_details", "store_code", "opening_date", False),
    ("before_customer_joined", "dim_users", "user_uuid", "join_date", False),
    ("before_product_added", "dim_products", "product_code", "date_added", False),
    ("after_card_expired", "dim_card_details", "card_number", "expiry_date", True),
]


def _contradictions(dates: Column, sale_is_last: bool) -> Column:
    """Those of a key's dates that the sale date must not be after, or before, but is."""
    return F.filter(dates, lambda d: c("sale_date") > d["other_date"] if sale_is_last else c("sale_date") < d["other_date"])


def _matches(dates: Column) -> Column:
    return F.coalesce(F.sum(F.aggregate(dates, F.lit(0).cast("bigint"), lambda n, d: n + d["matches"])), F.lit(0).cast("bigint"))


def _named(rule: str, dates: Column) -> Column:
    return F.transform(dates, lambda d: F.struct(F.lit(rule).alias("rule"), d["other_date"].alias("other_date"), d["matches"].alias("matches")))


def implausible_sales(spark: SparkSession, star: Star, root: str) -> DataFrame:
    """Rows checked and found implausible by each of four rules on a sale's date.

    The offending order rows are published as ``implausible_sales``, with the rule, both dates
    and the number of matches (more than one if a key is repeated in its dimension).  One pass over the
    fact does both: while the offending rows are written, Spark counts the checked ones.
    """
    rows = star.orders.join(star.sale_times.select("date_uuid", sale_date().alias("sale_date")), "date_uuid")
    checks, measures = [], []
    for rule, table, key, date, is_last in RULES:
        other = last_day_of_expiry(c(date)) if is_last else c(date)
        # A key's distinct dates in one row, so that a repeated key doesn't multiply the rows.
        dates = star.table(table).select(key, other.alias("other_date")).where(f"{key} is not null and other_date is not null").groupBy(key, "other_date").agg(F.count(F.lit(1)).alias("matches"))
        rows = rows.join(dates.groupBy(key).agg(F.collect_list(F.struct("other_date", "matches")).alias(rule)), key, "left")
        found = _contradictions(F.coalesce(rule, F.array()), is_last)
        measures += [_matches(c(rule)).alias(f"{rule}_checked"), _matches(found).alias(f"{rule}_found")]
        checks.append(_named(rule, found))
    counted = Observation("checked sales")
    found = rows.observe(counted, *measures).select(*star.orders.columns, "sale_date", F.explode(F.concat(*checks)).alias("check"))
    publish_tables({"implausible_sales": found.select(*star.orders.columns, "check.rule", "sale_date", "check.other_date", "check.matches")}, root)
    counts = counted.get
    return spark.createDataFrame([(rule, counts[f"{rule}_checked"], counts[f"{rule}_found"]) for rule, *_ in RULES], "rule string, checked_rows bigint, implausible_rows bigint")
