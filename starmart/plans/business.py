"""The nine business questions asked of the star.

Each takes a :class:`~starmart.plans.star.Star` and returns its answer in the
question's order.  Ties at a limit are broken by the group keys, ascending,
so answers are deterministic; in descending orders null counts as largest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import channel_label, country_label, sale_moment
from starmart.plans.measures import as_number, measures_by_dimension, money, priced_lines
from starmart.plans.star import Star

c = F.col


def stores_by_country(star: Star) -> DataFrame:
    """Stores per country code, each code labelled with its country; unordered.

    Grouping is by code, so two unknown codes give two ``Online`` rows.
    """
    per_code = star.stores.groupBy("country_code").agg(F.count(F.lit(1)).alias("total_no_stores"))
    return per_code.select(country_label(c("country_code")).alias("country"), "total_no_stores")


def top_store_localities(star: Star, k: int = 7) -> DataFrame:
    """The ``k`` localities with the most stores."""
    per_locality = star.stores.groupBy("locality").agg(F.count(F.lit(1)).alias("total_no_stores"))
    return per_locality.orderBy(c("total_no_stores").desc(), c("locality").asc_nulls_last()).limit(k)


def _revenue_by_sale_attributes(star: Star, attributes: list[str]) -> DataFrame:
    lines = priced_lines(star.orders, star.products)
    return measures_by_dimension(lines, "date_uuid", star.sale_times, attributes)


def top_sales_months(star: Star, k: int = 6) -> DataFrame:
    """The ``k`` calendar months, all years pooled, with the most revenue."""
    per_month = _revenue_by_sale_attributes(star, ["month"])
    return (
        per_month.select(money(c("sales")).alias("total_sales"), "month")
        .orderBy(c("total_sales").desc_nulls_first(), as_number(c("month")).asc_nulls_last(), c("month").asc_nulls_last())
        .limit(k)
    )


def sales_by_channel(star: Star) -> DataFrame:
    """Fact rows and units sold through the web portal versus offline stores."""
    joined = star.orders.join(star.stores.select("store_code", "store_type"), "store_code")
    per_channel = joined.groupBy(channel_label(c("store_type")).alias("location")).agg(
        F.count(F.lit(1)).alias("number_of_sales"),
        F.sum("product_quantity").cast("bigint").alias("product_quantity_count"),
    )
    return per_channel.select("number_of_sales", "product_quantity_count", "location").orderBy(
        c("number_of_sales").asc(), c("location").asc()
    )


def store_type_share(star: Star) -> DataFrame:
    """Revenue per store type and its share of all fact rows, in whole percent.

    The share's denominator is every fact row, matched to a store or not, so
    shares need not add up to 100.  The share is rounded to two places before
    it is multiplied by 100, so halves round up.  Unordered.

    One pass over the fact: it is counted per store and product before any join,
    so a product listed twice does not change the number of fact rows.
    """
    lines = star.orders.groupBy("store_code", "product_code").agg(F.count(F.lit(1)).alias("n"), F.sum("product_quantity").alias("units"))
    prices = star.products.groupBy("product_code").agg(F.count("product_price").alias("listings"), F.sum("product_price").alias("price"))
    per_store = (
        lines.join(prices, "product_code", "left")
        .groupBy("store_code")
        .agg(F.sum("n").alias("store_rows"), F.sum(c("n") * c("listings")).alias("rows"), F.sum(c("price") * c("units")).alias("sales"))
        .withColumn("all_rows", F.sum("store_rows").over(Window.partitionBy()))  # one row per store
    )
    per_type = (
        per_store.join(star.stores.select("store_code", "store_type"), "store_code")
        .groupBy("store_type")
        .agg(F.sum("sales").alias("sales"), F.sum("rows").alias("rows"), F.max("all_rows").alias("all_rows"))
        .filter(c("rows") > 0)
    )
    share = F.round(c("rows").cast("decimal(20,0)") / c("all_rows").cast("decimal(20,0)"), 2) * 100
    return per_type.select(
        money(c("sales")).alias("total_sales"),
        "store_type",
        share.cast("decimal(5,2)").alias("percentage_total(%)"),
    )


def top_sales_year_months(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` year-month pairs with the most revenue overall; a year may repeat."""
    per_pair = _revenue_by_sale_attributes(star, ["year", "month"])
    return (
        per_pair.select(money(c("sales")).alias("total_sales"), "year", "month")
        .orderBy(
            c("total_sales").desc_nulls_first(),
            as_number(c("year")).asc_nulls_last(),
            as_number(c("month")).asc_nulls_last(),
            c("year").asc_nulls_last(),
            c("month").asc_nulls_last(),
        )
        .limit(k)
    )


def staff_by_country(star: Star) -> DataFrame:
    """Total staff per store country code, the web portal included, largest first."""
    per_code = star.stores.groupBy("country_code").agg(
        F.sum("staff_numbers").cast("bigint").alias("total_staff_numbers")
    )
    return per_code.select("total_staff_numbers", "country_code").orderBy(
        c("total_staff_numbers").desc_nulls_first(), c("country_code").asc_nulls_last()
    )


def country_store_type_sales(star: Star, country_code: str = "DE") -> DataFrame:
    """Revenue per store type among one country's stores, smallest first."""
    stores = star.stores.filter(c("country_code") == F.lit(country_code)).select(
        "store_code", "store_type", "country_code"
    )
    lines = priced_lines(star.orders, star.products).join(stores, "store_code")
    per_type = lines.groupBy("store_type", "country_code").agg(F.sum("line_sales").alias("sales"))
    return per_type.select(money(c("sales")).alias("total_sales"), "store_type", "country_code").orderBy(
        c("total_sales").asc_nulls_last(), c("store_type").asc_nulls_last()
    )


def epoch_seconds(moment: F.Column) -> F.Column:
    """Whole seconds since 1970-01-01 of a ``timestamp_ntz``, free of time zones."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), moment)


def sales_pace_by_year(star: Star, k: int = 5) -> DataFrame:
    """Mean gap in seconds between consecutive sales, per year; the ``k`` slowest years.

    Sales are ordered by moment across all years and a gap belongs to the
    later sale's year.  Consecutive gaps inside a year add up to the
    difference of its endpoints, so no row-level ordering is needed: per year
    the sum is ``last - last of the previous year with sales`` over ``n``
    gaps, or ``last - first`` over ``n - 1`` gaps for the earliest year.  Only
    one row per year is ever ordered globally.
    """
    moments = star.sale_times.select(
        "year",
        epoch_seconds(sale_moment(c("year"), c("month"), c("day"), c("timestamp"))).alias("t"),
    ).filter(c("t").isNotNull())
    per_year = moments.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first"), F.max("t").alias("last")
    )
    in_order = Window.orderBy(as_number(c("year")), c("year"))
    with_prev = per_year.withColumn("prev_last", F.lag("last").over(in_order))
    mean_gap = (
        F.when(c("prev_last").isNotNull(), (c("last") - c("prev_last")) / c("n"))
        .when(c("n") > 1, (c("last") - c("first")) / (c("n") - 1))
        .cast("double")
    )
    return (
        with_prev.select("year", mean_gap.alias("actual_time_taken"))
        .orderBy(c("actual_time_taken").desc_nulls_first(), as_number(c("year")).asc(), c("year").asc())
        .limit(k)
    )


# The questions in the order the report answers them.
QUESTIONS = {
    "stores_by_country": stores_by_country,
    "top_store_localities": top_store_localities,
    "top_sales_months": top_sales_months,
    "sales_by_channel": sales_by_channel,
    "store_type_share": store_type_share,
    "top_sales_year_months": top_sales_year_months,
    "staff_by_country": staff_by_country,
    "country_store_type_sales": country_store_type_sales,
    "sales_pace_by_year": sales_pace_by_year,
}
