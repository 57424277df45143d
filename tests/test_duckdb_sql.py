"""Spark jobs against independent DuckDB SQL over the same raw tables."""

from decimal import Decimal

import duckdb
import pytest

from starmart import jobs
from starmart.plans.duckdb_sql import DUCKDB_SQL

TABLES = ["legacy_users", "card_details", "store_details", "products", "date_details", "orders_table"]
ORDERED = {
    "top_store_localities", "staff_by_country", "sales_by_channel", "country_store_type_sales",
    "top_sales_months", "sales_pace_by_year", "top_sales_year_months", "top_customers",
    "frequent_product_pairs",
}


def normal(value):
    if isinstance(value, Decimal):
        return float(value)
    return value


def assert_rows_equal(got, want):
    # Exact, floats included: money is decimal, means and weight sums are
    # computed from exact sums in both engines.
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w, (g, w)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_matches_duckdb_sql(spark, sample, name):
    folder, con = sample
    want = [tuple(normal(v) for v in row) for row in con.execute(DUCKDB_SQL[name]).fetchall()]
    got = [tuple(normal(v) for v in row) for row in getattr(jobs, name)(spark, folder).collect()]
    if name in ORDERED:
        assert_rows_equal(got, want)
    else:
        key = lambda r: tuple((v is None, str(v)) for v in r)
        assert_rows_equal(sorted(got, key=key), sorted(want, key=key))
