"""Queries without one fixed answer, checked against brute force on sf0.01:
approximate aggregates within their stated error, the previous-sale shift
against a plain window, the forecast's shape, and reject accounting."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.star import RawStar


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_customers_within_five_percent(spark, folder):
    star = RawStar(spark, folder)
    exact = (
        star.orders.join(star.sale_times.select("date_uuid", "year", "month"), "date_uuid")
        .groupBy("year", "month").agg(F.count_distinct("user_uuid").alias("n"))
    )
    approx = jobs.approx_distinct_customers_by_month(spark, folder)
    rows = exact.join(approx, ["year", "month"], "full").collect()
    assert rows and all(r.n is not None and r.approx_customers is not None for r in rows)
    assert all(abs(r.approx_customers - r.n) <= 0.05 * r.n for r in rows)


def test_distinct_cards_within_five_percent(spark, folder):
    orders = RawStar(spark, folder).orders
    exact = orders.groupBy("store_code").agg(F.count_distinct("card_number").alias("n"))
    rows = exact.join(jobs.approx_distinct_cards_per_store(spark, folder), "store_code", "full").collect()
    assert all(abs(r.approx_cards - r.n) <= 0.05 * r.n for r in rows)


def test_quantiles_within_one_percent_rank(spark, folder):
    star = RawStar(spark, folder)
    lines = (
        star.orders.join(star.products.select("product_code", "product_price"), "product_code")
        .join(star.stores.select("store_code", "store_type"), "store_code")
        .select("store_type", (F.col("product_price") * F.col("product_quantity")).cast("double").alias("v"))
    )
    values = defaultdict(list)
    for r in lines.collect():
        values[r.store_type].append(r.v)
    got = {r.store_type: r for r in jobs.approx_row_sales_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for store_type, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[store_type].orders == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            value = got[store_type][name]
            lo, hi = bisect.bisect_left(vs, value), bisect.bisect_right(vs, value)
            assert lo < hi, "the estimate is one of the group's values"
            exact_rank = q * n
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_top_products_meet_the_share_rules(spark, folder):
    orders = RawStar(spark, folder).orders.filter(F.col("product_code").isNotNull())
    units = Counter()
    for r in orders.groupBy("product_code").agg(F.sum("product_quantity").alias("u")).collect():
        units[r.product_code] = r.u or 0
    total = sum(units.values())
    got = {r.product_code: r.est_units for r in jobs.approx_top_products(spark, folder).collect()}
    for code, u in units.items():
        if u >= 0.01 * total:
            assert code in got
        if u < 0.005 * total:
            assert code not in got
    assert all(abs(est - units[code]) <= 0.005 * total for code, est in got.items())


def test_previous_sale_gaps_match_a_plain_window(spark, folder):
    got = jobs.previous_sale_gaps(spark, folder)
    assert got.count() == jobs.load_sale_times(spark, folder).count()
    # Ties share a moment, so compare per moment: the earliest row of each run
    # of equal moments must see the latest strictly earlier moment.
    moments = got.select("sale_moment").distinct()
    w = Window.orderBy("sale_moment")
    expected = moments.withColumn("prev", F.lag("sale_moment").over(w))
    per_moment = got.groupBy("sale_moment").agg(
        F.min("previous_moment").alias("first_prev"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("gap_seconds") == 0, 1).otherwise(0)).alias("zero_gaps"),
    )
    rows = per_moment.join(expected, "sale_moment").collect()
    for r in rows:
        if r.prev is None:
            assert r.n == 1 or r.zero_gaps == r.n - 1
        else:
            assert r.first_prev == r.prev
            assert r.zero_gaps == r.n - 1


def test_forecast_shape(spark, folder):
    got = jobs.monthly_revenue_forecast(spark, folder).collect()
    per_type = Counter(r.store_type for r in got)
    assert per_type and all(n == 3 for n in per_type.values())
    assert all(r.forecast_sales is not None and r.forecast_sales >= 0 for r in got)


def test_rejects_reconcile_with_the_load(spark, folder):
    star = RawStar(spark, folder)
    per_table = Counter()
    for r in jobs.rejects_by_rule(spark, folder).collect():
        per_table[r.table_name] += r.rows
    sources = {"legacy_users": "dim_users", "card_details": "dim_card_details", "store_details": "dim_store_details",
               "products": "dim_products", "orders_table": "orders_table", "date_details": "dim_date_times"}
    for source, table in sources.items():
        assert per_table[source] == star.raw(source).count() - star.table(table).count(), source
