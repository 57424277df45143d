"""The nine questions over a small hand-built star with known answers.

The star is already clean and holds only the columns the questions read;
it exposes the quirks: grouping by code, duplicate fact rows, shares that do
not total 100, a repeated year and a gap across New Year.
"""

from decimal import Decimal

import pytest

from starmart.plans import business
from starmart.plans.star import Star


class MemoryStar(Star):
    def __init__(self, tables):
        self.tables = tables

    def table(self, name):
        return self.tables[name]


@pytest.fixture(scope="module")
def star(spark):
    stores = spark.createDataFrame(
        [("WEB", "GB", "Web Portal", "N/A", 10), ("S1", "DE", "Local", "Berlin", 5), ("S2", "DE", "Outlet", "Berlin", 7),
         ("S3", "US", "Local", "Austin", 3), ("S4", "FR", "Local", "Paris", 2), ("S5", "ES", "Local", "Madrid", 1)],
        "store_code string, country_code string, store_type string, locality string, staff_numbers smallint",
    )
    products = spark.createDataFrame(
        [("P1", Decimal("9.99")), ("P2", Decimal("100.00"))], "product_code string, product_price decimal(12,2)"
    )
    sale_times = spark.createDataFrame(
        [("D1", "2020", "12", "31", "22:00:00"), ("D2", "2020", "12", "31", "23:00:00"), ("D3", "2021", "1", "1", "01:00:00"),
         ("D4", "2021", "1", "1", "01:00:00"), ("D5", "2021", "2", "1", "01:00:00")],
        "date_uuid string, year string, month string, day string, timestamp string",
    )
    orders = spark.createDataFrame(
        [("D1", "WEB", "P1", 2), ("D2", "S1", "P2", 1), ("D3", "S1", "P1", 3), ("D4", "S2", "P2", 2),
         ("D5", "S3", "P1", 1), ("D5", "S3", "P1", 1), ("D5", "S1", "P2", 1), ("D1", "S2", "P1", 1)],
        "date_uuid string, store_code string, product_code string, product_quantity smallint",
    )
    return MemoryStar(
        {"dim_store_details": stores, "dim_products": products, "dim_date_times": sale_times, "orders_table": orders}
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stores_by_country(star):
    assert sorted(rows(business.stores_by_country(star))) == [
        ("America", 1), ("Germany", 2), ("Online", 1), ("Online", 1), ("United Kingdom", 1)
    ]


def test_top_store_localities(star):
    assert rows(business.top_store_localities(star)) == [
        ("Berlin", 2), ("Austin", 1), ("Madrid", 1), ("N/A", 1), ("Paris", 1)
    ]


def test_top_sales_months(star):
    assert rows(business.top_sales_months(star)) == [
        (Decimal("229.97"), "1"), (Decimal("129.97"), "12"), (Decimal("119.98"), "2")
    ]


def test_sales_by_channel(star):
    assert rows(business.sales_by_channel(star)) == [(1, 2, "Web"), (7, 10, "Offline")]


def test_store_type_share(star):
    out = sorted(rows(business.store_type_share(star)), key=lambda r: r[1])
    assert out == [
        (Decimal("249.95"), "Local", Decimal("63.00")),
        (Decimal("209.99"), "Outlet", Decimal("25.00")),
        (Decimal("19.98"), "Web Portal", Decimal("13.00")),
    ]


def test_top_sales_year_months(star):
    assert rows(business.top_sales_year_months(star)) == [
        (Decimal("229.97"), "2021", "1"), (Decimal("129.97"), "2020", "12"), (Decimal("119.98"), "2021", "2")
    ]


def test_staff_by_country(star):
    assert rows(business.staff_by_country(star)) == [(12, "DE"), (10, "GB"), (3, "US"), (2, "FR"), (1, "ES")]


def test_country_store_type_sales(star):
    assert rows(business.country_store_type_sales(star)) == [
        (Decimal("209.99"), "Outlet", "DE"), (Decimal("229.97"), "Local", "DE")
    ]


def test_sales_pace_by_year(star):
    assert rows(business.sales_pace_by_year(star)) == [("2021", 895200.0), ("2020", 3600.0)]
