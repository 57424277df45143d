"""Runnable jobs: each takes a session and the folder holding the raw source
tables (``legacy_users``, ``card_details``, ``store_details``, ``products``,
``date_details`` and ``orders_table`` as Parquet) and returns a DataFrame.

These are the entry points a scheduler calls; the logic lives in
:mod:`starmart.plans`, :mod:`starmart.operators` and :mod:`starmart.functions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from starmart.operators.ordering import dense_index
from starmart.operators.rows import drop_rows_by_id as drop_listed_rows
from starmart.operators.rows import patch_cells as patch_listed_cells
from starmart.plans import audits, baskets, business, cube, customers, deliveries, forecast, keys, places, plausibility, recommend, sales, warehouse
from starmart.plans.cleaning import clean_products
from starmart.plans.star import RawStar
from starmart.session import new_run_id, warehouse_root
from starmart.sources.versions import publish_tables, read_table


def _star(spark: SparkSession, folder: str) -> RawStar:
    return RawStar(spark, folder)


def _load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Publish one clean table and its rejects under the warehouse root."""
    return warehouse.load_table(spark, _star(spark, folder), warehouse_root(spark), table)


# Loading the star -----------------------------------------------------------

def load_users(spark: SparkSession, folder: str) -> DataFrame:
    """Clean legacy users (``dim_users``)."""
    return _load(spark, folder, "dim_users")


def load_card_details(spark: SparkSession, folder: str) -> DataFrame:
    """Clean card rows from every document page (``dim_card_details``)."""
    return _load(spark, folder, "dim_card_details")


def load_store_details(spark: SparkSession, folder: str) -> DataFrame:
    """Clean store records, web portal included (``dim_store_details``)."""
    return _load(spark, folder, "dim_store_details")


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Clean product catalogue (``dim_products``)."""
    return _load(spark, folder, "dim_products")


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed order lines, every row kept (``orders_table``)."""
    return _load(spark, folder, "orders_table")


def load_sale_times(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clean sale moments from all files (``dim_date_times``)."""
    return _load(spark, folder, "dim_date_times")


# The nine business questions ------------------------------------------------

def stores_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Stores per country code, labelled with the country name."""
    return business.stores_by_country(_star(spark, folder))


def top_store_localities(spark: SparkSession, folder: str) -> DataFrame:
    """The seven localities with the most stores."""
    return business.top_store_localities(_star(spark, folder))


def top_sales_months(spark: SparkSession, folder: str) -> DataFrame:
    """The six calendar months with the most revenue, all years pooled."""
    return business.top_sales_months(_star(spark, folder))


def sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows and units sold online versus offline."""
    return business.sales_by_channel(_star(spark, folder))


def store_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store type and its share of all order rows."""
    return business.store_type_share(_star(spark, folder))


def top_sales_year_months(spark: SparkSession, folder: str) -> DataFrame:
    """The ten year-month pairs with the most revenue overall."""
    return business.top_sales_year_months(_star(spark, folder))


def staff_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Total staff per store country code."""
    return business.staff_by_country(_star(spark, folder))


def country_store_type_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store type among German stores, smallest first."""
    return business.country_store_type_sales(_star(spark, folder))


def sales_pace_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean time between consecutive sales per year; the five slowest years."""
    return business.sales_pace_by_year(_star(spark, folder))


# Warehouse load, keys and the report ----------------------------------------

def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six sources into the star and publish it under the warehouse root."""
    return warehouse.load_warehouse(spark, _star(spark, folder), warehouse_root(spark))


def enforce_star_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star and publish it without the rows that break a primary or foreign key."""
    return keys.enforce_star_keys(spark, _star(spark, folder), warehouse_root(spark))


def add_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Add the sources in the folder to the star built from deliveries; a second time changes nothing."""
    return deliveries.apply_delivery(spark, f"{warehouse_root(spark)}/deliveries", folder, _star(spark, folder))


def remove_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Take the rows that came from the folder back out of the star built from deliveries."""
    return deliveries.withdraw_delivery(spark, f"{warehouse_root(spark)}/deliveries", folder)


def business_questions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load and publish the star, then answer the nine questions from the published tables."""
    root = warehouse_root(spark)
    warehouse.load_warehouse(spark, _star(spark, folder), root)
    return warehouse.business_questions_report(spark, root)


def conform_star(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per primary and foreign key of the star."""
    return warehouse.conform_star(_star(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension key values that are repeated or null."""
    return warehouse.check_primary_keys(_star(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact key values with no dimension row."""
    return warehouse.check_foreign_keys(_star(spark, folder))


def sink_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the clean users as a new table in the folder ``target``; fails if they are there already.

    Without a target a new folder of the warehouse is taken.
    """
    return warehouse.sink_users(spark, _star(spark, folder), target or f"{warehouse_root(spark)}/sink-{new_run_id()}")


# Audits of the raw deliveries -----------------------------------------------

def rejects_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by each cleaning rule, per source table."""
    return audits.rejects_by_rule(_star(spark, folder))


def duplicate_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows loaded more than once."""
    return audits.duplicate_order_rows(_star(spark, folder).raw("orders_table"))


def redelivered_sale_times(spark: SparkSession, folder: str) -> DataFrame:
    """Sales delivered in more than one file row."""
    return audits.redelivered_sale_times(_star(spark, folder).raw("date_details"))


def late_sale_times(spark: SparkSession, folder: str) -> DataFrame:
    """Sale-time rows that arrived after newer sales."""
    return audits.late_sale_times(_star(spark, folder).raw("date_details"))


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw date texts that no accepted layout reads."""
    return audits.unparseable_dates(_star(spark, folder))


def weight_notation_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue lines per weight notation."""
    return audits.weight_notation_mix(_star(spark, folder).raw("products"))


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Type and non-null counts of every raw column."""
    return audits.profile_raw_tables(_star(spark, folder))


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Levels of the star's categorical columns."""
    return audits.category_levels(_star(spark, folder))


def suggest_category_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt values of the raw categorical columns with the likely right ones."""
    return audits.suggest_category_repairs(_star(spark, folder))


def previous_sale_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with the previous sale moment overall and the gap."""
    return audits.previous_sale_gaps(_star(spark, folder).sale_times)


# Row edits on the raw catalogue ---------------------------------------------

# Catalogue row ids a data steward listed for removal.
LISTED_PRODUCT_IDS = [0, 1, 2]
# Catalogue cells a data steward corrected: (row id, column, new value).
PRODUCT_CORRECTIONS = [(0, "date_added", "2018-10-22"), (1, "date_added", "2017-09-06"), (2, "weight", None)]


def drop_rows_by_id(spark: SparkSession, folder: str, ids: list[int] = LISTED_PRODUCT_IDS) -> DataFrame:
    """The raw catalogue without the listed row ids."""
    return drop_listed_rows(spark, _star(spark, folder).raw("products"), "unnamed_0", ids)


def patch_cells(spark: SparkSession, folder: str, corrections: list[tuple] = PRODUCT_CORRECTIONS) -> DataFrame:
    """The raw catalogue with the listed cells corrected."""
    return patch_listed_cells(spark, _star(spark, folder).raw("products"), "unnamed_0", corrections)


def dense_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Kept catalogue rows numbered 0..n-1 by source row id."""
    kept = clean_products(_star(spark, folder).raw("products"), carry=("unnamed_0",)).kept
    indexed = dense_index(kept.select("unnamed_0", "product_code"), [F.col("unnamed_0"), F.col("product_code")])
    return indexed.select("unnamed_0", "product_code", "row_index")


# Sales analytics ------------------------------------------------------------

def revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per store."""
    return sales.revenue_by_store(_star(spark, folder))


def revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per store country."""
    return sales.revenue_by_country_month(_star(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product category."""
    return sales.revenue_by_category(_star(spark, folder))


def revenue_by_weight_class(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue and shipped weight per weight class."""
    return sales.revenue_by_weight_class(_star(spark, folder))


def sales_by_time_period(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per part of the day."""
    return sales.sales_by_time_period(_star(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the most revenue."""
    return sales.top_customers(_star(spark, folder))


def revenue_by_customer_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, orders and revenue per customer country."""
    return sales.revenue_by_customer_country(_star(spark, folder))


def card_provider_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per card provider."""
    return sales.card_provider_mix(_star(spark, folder))


def removed_products_still_selling(spark: SparkSession, folder: str) -> DataFrame:
    """Removed products that still appear in orders."""
    return sales.removed_products_still_selling(_star(spark, folder))


def revenue_per_staff_member(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per staff member of every staffed store."""
    return sales.revenue_per_staff_member(_star(spark, folder))


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue products no order refers to."""
    return sales.unsold_products(_star(spark, folder))


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who never ordered, per country."""
    return sales.inactive_customers(_star(spark, folder))


def monthly_revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with the running total within each year."""
    return sales.monthly_revenue_running_total(_star(spark, folder))


def year_over_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue and growth over the previous year."""
    return sales.year_over_year_growth(_star(spark, folder))


def top_stores_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-selling stores of each month."""
    return sales.top_stores_per_month(_star(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per calendar day."""
    return sales.daily_sales(_star(spark, folder))


def sales_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per hour of the day."""
    return sales.sales_by_hour(_star(spark, folder))


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per ISO weekday."""
    return sales.sales_by_weekday(_star(spark, folder))


def average_basket_by_store_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean units and revenue per order row for each store type."""
    return sales.average_basket_by_store_type(_star(spark, folder))


def store_opening_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Stores and revenue by opening year."""
    return sales.store_opening_cohorts(_star(spark, folder))


def user_join_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, buyers and revenue by joining year."""
    return sales.user_join_cohorts(_star(spark, folder))


def customer_birth_decades(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue by decade of birth."""
    return sales.customer_birth_decades(_star(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines baskets hold."""
    return sales.basket_size_distribution(_star(spark, folder))


def products_by_weight_class(spark: SparkSession, folder: str) -> DataFrame:
    """Clean products and total weight per weight class."""
    return sales.products_by_weight_class(_star(spark, folder))


def wide_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the order lines with every dimension's main attributes."""
    root = warehouse_root(spark)
    return read_table(spark, root, "wide_sales", publish_tables({"wide_sales": sales.wide_sales_table(_star(spark, folder))}, root))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Publish sales totals at every level of year, store country, store type and category."""
    root = warehouse_root(spark)
    return read_table(spark, root, "sales_cube", publish_tables({"sales_cube": cube.sales_cube(_star(spark, folder))}, root))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct paying customers per month."""
    return sales.approx_distinct_customers_by_month(_star(spark, folder))


def approx_distinct_cards_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct cards used per store."""
    return sales.approx_distinct_cards_per_store(_star(spark, folder))


def approx_row_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of order-row revenue per store type."""
    return sales.approx_row_sales_quantiles(_star(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with a large share of all units."""
    return sales.approx_top_products(_star(spark, folder))


def implausible_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose date contradicts their store, customer, product or card, per rule."""
    return plausibility.implausible_sales(spark, _star(spark, folder), warehouse_root(spark))


def impossible_card_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Cards used at two stores too far apart for the time between."""
    return plausibility.impossible_card_journeys(_star(spark, folder))


# Customers and stores --------------------------------------------------------

def standardise_phone_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers' phone numbers in one international form."""
    return customers.standardise_phone_numbers(_star(spark, folder))


def unify_customers(spark: SparkSession, folder: str) -> DataFrame:
    """People registered under several user ids, with one person id for each."""
    return customers.unify_customers(_star(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first year buy again in later years."""
    return customers.customer_retention(_star(spark, folder))


def score_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Buying customers scored on how recently, how often and how much they buy."""
    return customers.score_customers(_star(spark, folder))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products each customer has not bought yet but may want."""
    return recommend.recommend_products(_star(spark, folder))


def nearest_stores(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other store of every physical store."""
    return places.nearest_stores(_star(spark, folder))


def new_store_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of the stores around each new store, the year before and the year after it opened."""
    return places.new_store_impact(_star(spark, folder))


def predict_customer_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's purchases in the latest year, predicted from the years before."""
    return customers.predict_customer_purchases(_star(spark, folder))


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue forecast for the next three months per store type."""
    return forecast.monthly_revenue_forecast(_star(spark, folder))


def frequent_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty product pairs most often bought in the same basket, exactly."""
    return baskets.frequent_product_pairs(_star(spark, folder))
