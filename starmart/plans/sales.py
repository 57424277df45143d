"""Sales analytics over the star beyond the nine business questions.

Revenue is always exact (decimal) and rounded half-up to pennies after
summing; orders count joined fact rows, repeated rows included, and units sum
``product_quantity``.  Joins to the growing dimensions (sale times, users,
cards) go through pre-aggregated fact rows, see :mod:`starmart.plans.measures`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import sale_moment
from starmart.plans.measures import (
    as_number,
    exact_double_sum,
    exact_mean,
    finish,
    measures_by_dimension,
    money,
    priced_lines,
    sale_date,
)
from starmart.plans.star import Star

c = F.col


def _lines(star: Star, *product_columns: str) -> DataFrame:
    return priced_lines(star.orders, star.products, *product_columns)


# Revenue by store, product and place ----------------------------------------

def revenue_by_store(star: Star) -> DataFrame:
    """Orders, units and revenue per store (web portal included); unordered."""
    stores = star.stores.select("store_code", "store_type", "country_code")
    per = _lines(star).join(stores, "store_code").groupBy("store_code", "store_type", "country_code").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("product_quantity").alias("units"), F.sum("line_sales").alias("sales")
    )
    return finish(per, ["store_code", "store_type", "country_code"])


def revenue_by_country_month(star: Star) -> DataFrame:
    """Monthly revenue per store country code; unordered."""
    lines = _lines(star).join(star.stores.select("store_code", "country_code"), "store_code")
    per = measures_by_dimension(
        lines, "date_uuid", star.sale_times, ["country_code", "year", "month"], carry=["country_code"]
    )
    return finish(per, ["country_code", "year", "month"])


def revenue_by_category(star: Star) -> DataFrame:
    """Units and revenue per product category; unordered."""
    per = _lines(star, "category").groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("product_quantity").alias("units"), F.sum("line_sales").alias("sales")
    )
    return finish(per, ["category"])


def revenue_by_weight_class(star: Star) -> DataFrame:
    """Units, revenue and shipped kilograms per weight class, for delivery planning."""
    per = _lines(star, "weight_class", "weight_in_kg").groupBy("weight_class").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("product_quantity").alias("units"),
        F.sum("line_sales").alias("sales"),
        exact_double_sum(c("weight_in_kg") * c("product_quantity")).alias("shipped_kg"),
    )
    return per.select(
        "weight_class",
        c("orders").cast("bigint").alias("orders"),
        c("units").cast("bigint").alias("units"),
        money(c("sales")).alias("total_sales"),
        c("shipped_kg").cast("double").alias("shipped_kg"),
    )


def sales_by_time_period(star: Star) -> DataFrame:
    """Orders, units and revenue per recorded part of the day."""
    per = measures_by_dimension(_lines(star), "date_uuid", star.sale_times, ["time_period"])
    return finish(per, ["time_period"])


def removed_products_still_selling(star: Star) -> DataFrame:
    """Products marked removed from the catalogue that still appear in orders."""
    removed = star.products.filter(c("still_available") == F.lit(False))
    per = priced_lines(star.orders, removed).groupBy("product_code").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("product_quantity").alias("units"), F.sum("line_sales").alias("sales")
    )
    return finish(per, ["product_code"])


def revenue_per_staff_member(star: Star) -> DataFrame:
    """Revenue per staff member for every store with staff; a store without sales has 0."""
    per_store = _lines(star).groupBy("store_code").agg(F.sum("line_sales").alias("sales"))
    staffed = star.stores.filter(c("staff_numbers") > 0).select("store_code", "staff_numbers")
    joined = staffed.join(per_store, "store_code", "left")
    total = money(F.coalesce(c("sales"), F.lit(0)))
    return joined.select(
        "store_code",
        "staff_numbers",
        total.alias("total_sales"),
        (total.cast("double") / c("staff_numbers")).alias("sales_per_staff"),
    )


def average_basket_by_store_type(star: Star) -> DataFrame:
    """Order rows, mean units and mean revenue per order row for each store type."""
    lines = _lines(star).join(star.stores.select("store_code", "store_type"), "store_code")
    return lines.groupBy("store_type").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_mean(c("product_quantity")).alias("avg_units"),
        exact_mean(c("line_sales")).alias("avg_row_sales"),
    )


def store_opening_cohorts(star: Star) -> DataFrame:
    """Stores and their revenue grouped by the year they opened."""
    per_store = _lines(star).groupBy("store_code").agg(F.sum("line_sales").alias("sales"))
    stores = star.stores.select("store_code", F.year("opening_date").alias("opening_year"))
    joined = stores.join(per_store, "store_code", "left")
    return joined.groupBy("opening_year").agg(
        F.count(F.lit(1)).alias("stores"), money(F.coalesce(F.sum("sales"), F.lit(0))).alias("total_sales")
    )


# Customers and cards ---------------------------------------------------------

def top_customers(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` customers (fact user ids) with the most revenue."""
    per = _lines(star).groupBy("user_uuid").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("product_quantity").alias("units"), F.sum("line_sales").alias("sales")
    )
    return finish(per, ["user_uuid"]).orderBy(
        c("total_sales").desc_nulls_last(), c("user_uuid").asc_nulls_last()
    ).limit(k)


def revenue_by_customer_country(star: Star) -> DataFrame:
    """Customers, orders and revenue per customer country code."""
    per = measures_by_dimension(
        _lines(star), "user_uuid", star.users, ["country_code"],
        extra=[F.count_distinct("user_uuid").alias("customers")],
    )
    return per.select(
        "country_code",
        "customers",
        c("orders").cast("bigint").alias("orders"),
        c("units").cast("bigint").alias("units"),
        money(c("sales")).alias("total_sales"),
    )


def card_provider_mix(star: Star) -> DataFrame:
    """Cards used, orders and revenue per card provider; unknown cards drop out."""
    per = measures_by_dimension(
        _lines(star), "card_number", star.cards, ["card_provider"],
        extra=[F.count_distinct("card_number").alias("cards")],
    )
    return per.select(
        "card_provider",
        "cards",
        c("orders").cast("bigint").alias("orders"),
        c("units").cast("bigint").alias("units"),
        money(c("sales")).alias("total_sales"),
    )


def _sales_per_user(star: Star) -> DataFrame:
    return _lines(star).filter(c("user_uuid").isNotNull()).groupBy("user_uuid").agg(F.sum("line_sales").alias("sales"))


def user_join_cohorts(star: Star) -> DataFrame:
    """Customers by the year they joined: how many, how many bought, and their revenue.

    One pass over the fact: every user id found in the fact gets a row, with
    the revenue of its lines whose product is known (null if none is).
    """
    prices = star.products.select("product_code", "product_price")
    per_user = (
        star.orders.filter(c("user_uuid").isNotNull())
        .join(prices, "product_code", "left")
        .groupBy("user_uuid")
        .agg(F.sum(c("product_price") * c("product_quantity")).alias("sales"))
        .withColumn("bought", F.lit(True))
    )
    users = star.users.select("user_uuid", F.year("join_date").alias("join_year"))
    joined = users.join(per_user, "user_uuid", "left")
    return joined.groupBy("join_year").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_distinct(F.when(c("bought"), c("user_uuid"))).alias("buying_users"),
        money(F.coalesce(F.sum("sales"), F.lit(0))).alias("total_sales"),
    )


def customer_birth_decades(star: Star) -> DataFrame:
    """Customers and their revenue by decade of birth (1967 gives 1960)."""
    users = star.users.select("user_uuid", (F.floor(F.year("date_of_birth") / 10) * 10).cast("int").alias("decade"))
    joined = users.join(_sales_per_user(star), "user_uuid", "left")
    return joined.groupBy("decade").agg(
        F.count_distinct("user_uuid").alias("customers"),
        money(F.coalesce(F.sum("sales"), F.lit(0))).alias("total_sales"),
    )


def inactive_customers(star: Star) -> DataFrame:
    """Customers who never placed an order, per country code."""
    buyers = star.orders.filter(c("user_uuid").isNotNull()).select("user_uuid").distinct().withColumn("bought", F.lit(True))
    joined = star.users.select("user_uuid", "country_code").join(buyers, "user_uuid", "left")
    return joined.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(c("bought").isNull(), F.lit(1))).alias("inactive_users"),
    )


def unsold_products(star: Star) -> DataFrame:
    """Catalogue products no order row refers to.

    The fact's product codes are de-duplicated first (combining on each
    partition), so a best-selling product does not load one task.
    """
    sold = star.orders.filter(c("product_code").isNotNull()).select("product_code").distinct()
    return star.products.join(sold, "product_code", "left_anti").select("product_code", "category", "still_available")


# Calendar views ------------------------------------------------------------------

def monthly_revenue(star: Star) -> DataFrame:
    """Orders, units and unrounded revenue per year and month of sale."""
    return measures_by_dimension(_lines(star), "date_uuid", star.sale_times, ["year", "month"])


def monthly_revenue_running_total(star: Star) -> DataFrame:
    """Monthly revenue with the running total since the start of each year."""
    per = monthly_revenue(star)
    in_year = Window.partitionBy("year").orderBy(as_number(c("month")), c("month")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per.select(
        "year", "month", money(c("sales")).alias("total_sales"), money(F.sum("sales").over(in_year)).alias("running_total")
    )


def year_over_year_growth(star: Star) -> DataFrame:
    """Yearly revenue and growth in percent over the previous calendar year."""
    per_year = measures_by_dimension(_lines(star), "date_uuid", star.sale_times, ["year"]).select(
        "year", as_number(c("year")).alias("y"), money(c("sales")).alias("total_sales")
    )
    previous = per_year.select((c("y") + 1).alias("y"), c("total_sales").alias("previous_year_sales"))
    joined = per_year.join(previous, "y", "left")
    growth = F.when(
        c("previous_year_sales") != 0,
        (c("total_sales") - c("previous_year_sales")).cast("double") / c("previous_year_sales").cast("double") * 100,
    )
    return joined.select("year", "total_sales", "previous_year_sales", growth.alias("growth_pct"))


def top_stores_per_month(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` stores with most revenue in each year and month; the web portal competes too."""
    per = measures_by_dimension(
        _lines(star), "date_uuid", star.sale_times, ["year", "month", "store_code"], carry=["store_code"]
    ).select("year", "month", "store_code", money(c("sales")).alias("total_sales"))
    ranked = Window.partitionBy("year", "month").orderBy(c("total_sales").desc_nulls_last(), c("store_code").asc_nulls_last())
    return (
        per.withColumn("store_rank", F.row_number().over(ranked))
        .filter(c("store_rank") <= k)
        .select("year", "month", c("store_rank").cast("int").alias("store_rank"), "store_code", "total_sales")
    )


def daily_sales(star: Star) -> DataFrame:
    """Orders, units and revenue for every calendar day with sales."""
    dates = star.sale_times.select("date_uuid", sale_date().alias("sale_date"))
    return finish(measures_by_dimension(_lines(star), "date_uuid", dates, ["sale_date"]), ["sale_date"])


def sales_by_hour(star: Star) -> DataFrame:
    """Orders, units and revenue per hour of the day, all days pooled."""
    dates = star.sale_times.select("date_uuid", F.substring("timestamp", 1, 2).try_cast("int").alias("hour"))
    return finish(measures_by_dimension(_lines(star), "date_uuid", dates, ["hour"]), ["hour"])


def sales_by_weekday(star: Star) -> DataFrame:
    """Orders, units and revenue per ISO day of the week (1 Monday to 7 Sunday)."""
    dates = star.sale_times.select("date_uuid", (F.weekday(sale_date()) + 1).cast("int").alias("weekday"))
    return finish(measures_by_dimension(_lines(star), "date_uuid", dates, ["weekday"]), ["weekday"])


# Baskets, products and the wide table -------------------------------------------

def basket_size_distribution(star: Star) -> DataFrame:
    """How many order lines baskets (lines sharing a sale id) hold."""
    sizes = star.orders.filter(c("date_uuid").isNotNull()).groupBy("date_uuid").agg(F.count(F.lit(1)).alias("size"))
    per_size = sizes.groupBy("size").agg(F.count(F.lit(1)).alias("baskets"))
    return per_size.select(
        c("size").alias("lines_per_basket"), "baskets", (c("size") * c("baskets")).alias("lines")
    )


def products_by_weight_class(star: Star) -> DataFrame:
    """Clean products and their total weight per weight class."""
    return star.products.groupBy("weight_class").agg(
        F.count(F.lit(1)).alias("products"), exact_double_sum(c("weight_in_kg")).alias("total_weight_kg")
    )


def wide_sales_table(star: Star) -> DataFrame:
    """One wide row per order line with every dimension's main attributes.

    Row-level joins: a fact row without a match in any dimension drops out,
    and one matching several rows appears once per match.  The growing
    dimensions (sale times, users, cards) are sort-merge joined first, while
    the fact rows are still narrow, with adaptive execution splitting skewed
    keys; the fixed-size store and product dimensions are broadcast last, so
    their columns never travel through a shuffle.
    """
    users = star.users.select("user_uuid", c("country_code").alias("user_country_code"))
    cards = star.cards.select("card_number", "card_provider")
    stores = star.stores.select("store_code", "store_type", "country_code")
    products = star.products.select("product_code", "category", "product_price")
    dates = star.sale_times.select(
        "date_uuid", sale_moment(c("year"), c("month"), c("day"), c("timestamp")).alias("sale_moment")
    )
    joined = (
        star.orders.join(dates, "date_uuid")
        .join(users, "user_uuid")
        .join(cards, "card_number")
        .join(stores, "store_code")
        .join(products, "product_code")
    )
    return joined.select(
        "date_uuid", "user_uuid", "card_number", "store_code", "product_code", "product_quantity",
        "sale_moment", "store_type", "country_code", "user_country_code", "card_provider", "category",
        "product_price", (c("product_price") * c("product_quantity")).cast("decimal(18,2)").alias("line_sales"),
    )


# Approximate aggregates -------------------------------------------------------------

# Relative standard deviation asked of the HyperLogLog++ distinct counters.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch; rank error is about 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_month(star: Star) -> DataFrame:
    """Approximate distinct paying customers per year and month."""
    pairs = star.orders.filter(c("date_uuid").isNotNull()).select("date_uuid", "user_uuid").distinct()
    joined = pairs.join(star.sale_times.select("date_uuid", "year", "month"), "date_uuid")
    return joined.groupBy("year", "month").agg(
        F.approx_count_distinct("user_uuid", DISTINCT_RSD).cast("double").alias("approx_customers")
    )


def approx_distinct_cards_per_store(star: Star) -> DataFrame:
    """Approximate distinct payment cards used at each store."""
    return star.orders.groupBy("store_code").agg(
        F.approx_count_distinct("card_number", DISTINCT_RSD).cast("double").alias("approx_cards")
    )


def approx_row_sales_quantiles(star: Star) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order-row revenue per store type."""
    lines = _lines(star).join(star.stores.select("store_code", "store_type"), "store_code")
    q = F.percentile_approx(c("line_sales").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = lines.groupBy("store_type").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return per.select(
        "store_type", "orders",
        c("q")[0].alias("p50"), c("q")[1].alias("p90"), c("q")[2].alias("p99"),
    )


# Share of all units above which a product is reported as a top product; any
# value from 0.5% to 1% meets the promise, the midpoint leaves room both ways.
TOP_PRODUCT_SHARE = 0.0075


def approx_top_products(star: Star, share: float = TOP_PRODUCT_SHARE) -> DataFrame:
    """Products carrying a large share of all units, in one pass over the fact.

    Units are summed per product with map-side combining; the grand total is
    taken from that small per-product result, so the fact is scanned once.
    """
    per = star.orders.groupBy("product_code").agg(F.sum("product_quantity").alias("units"))
    total = per.agg(F.sum("units").alias("all_units"))
    return (
        per.crossJoin(F.broadcast(total))
        .filter(c("product_code").isNotNull() & (c("units") >= c("all_units") * F.lit(share)))
        .select("product_code", c("units").cast("double").alias("est_units"))
    )
