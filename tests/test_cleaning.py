"""Cleaners: row accounting on real and odd samples, and round trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import cleaning
from starmart.plans.star import CLEANERS, RawStar


@pytest.mark.parametrize("sample", ["sf0.001", "../odd"])
@pytest.mark.parametrize("table", list(CLEANERS))
def test_kept_plus_rejected_is_input(spark, data_dir, sample, table):
    folder = f"{data_dir}/{sample}" if not sample.startswith("..") else f"{data_dir}/odd"
    star = RawStar(spark, folder)
    source, _ = CLEANERS[table]
    cleaned = star.cleaned(table)
    rows_in = star.raw(source).count()
    if table == "dim_date_times":
        before_collapse = cleaning.clean_sale_time_rows(star.raw(source)).kept.count()
        assert before_collapse + cleaned.rejected.count() == rows_in
        assert cleaned.kept.count() == cleaned.kept.distinct().count()
    else:
        assert cleaned.kept.count() + cleaned.rejected.count() == rows_in


def test_orders_keep_every_valid_row(spark, data_dir):
    star = RawStar(spark, f"{data_dir}/sf0.001")
    assert star.orders.count() == star.raw("orders_table").count()


def test_users_round_trip(spark):
    # Made-up users for the test: known clean values written the messy way.
    raw = spark.createDataFrame(
        [
            (1, "ADA", "O'Neil ", "1968 October 16", "Acme", "Ada@Example.com", "Flat 1/A\nHigh St", "United Kingdom",
             "GGB", "01632 000000", "2010/01/02", "A0EEBC99-9C0B-4EF8-BB6D-6BB9BD380A11"),
            (2, "NULL", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL"),
            (3, "X9AB12CD", "X9AB12CD", "X9AB12CD", "X9AB12CD", "X9AB12CD", "X9AB12CD", "X9AB12CD", "X9AB12CD",
             "X9AB12CD", "X9AB12CD", "X9AB12CD"),
            (4, "Jörg", "Müller", "2004-02-30", "A", "b", "c", "Germany", "DE", "1", "2010-01-01", None),
        ],
        "index bigint, first_name string, last_name string, date_of_birth string, company string, "
        "email_address string, address string, country string, country_code string, phone_number string, "
        "join_date string, user_uuid string",
    )
    cleaned = cleaning.clean_users(raw)
    kept = cleaned.kept.collect()
    assert len(kept) == 1
    row = kept[0]
    assert row.first_name == "ada" and row.last_name == "o'neil "
    assert row.date_of_birth == dt.date(1968, 10, 16) and row.join_date == dt.date(2010, 1, 2)
    assert row.address == "flat 1a, high st" and row.country_code == "GB"
    assert row.user_uuid == "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"
    reasons = {r["index"]: r["reject_reason"] for r in cleaned.rejected.collect()}
    assert reasons == {2: "first_name_sentinel", 3: "first_name_has_digit", 4: "date_of_birth_unparseable"}


def test_sale_times_collapse_identical_redeliveries(spark):
    raw = spark.createDataFrame(
        [
            ("f1", "0", "10:00:00", "07", "2020", "09", "Morning", "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"),
            ("f2", "0", "10:00:00", "7", "2020", "9", "Morning", "A0EEBC99-9C0B-4EF8-BB6D-6BB9BD380A11"),
            ("f2", "1", "10:00:01", "7", "2020", "9", "Morning", "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"),
            ("f3", "0", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL"),
            ("f3", "1", "10:00:00", "2", "2021", "29", "Morning", "b0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"),
        ],
        "source_file string, row_key string, timestamp string, month string, year string, day string, "
        "time_period string, date_uuid string",
    )
    cleaned = cleaning.clean_sale_times(raw)
    kept = sorted(tuple(r) for r in cleaned.kept.collect())
    assert kept == [
        ("10:00:00", "7", "2020", "9", "Morning", "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"),
        ("10:00:01", "7", "2020", "9", "Morning", "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"),
    ]
    assert sorted(r.reject_reason for r in cleaned.rejected.collect()) == ["not_a_real_moment", "timestamp_has_letter"]


def test_cards_strip_marks_and_headers(spark):
    raw = spark.createDataFrame(
        [
            ("d", 1, 0, "card_number", "expiry_date", "card_provider", "date_payment_confirmed"),
            ("d", 1, 1, "???0004001", "09/26", "Visa", "03/04/2020"),
            ("d", 1, 2, "4002", "09/26", None, "2020-01-01"),
        ],
        "doc_path string, page int, row_on_page int, card_number string, expiry_date string, "
        "card_provider string, date_payment_confirmed string",
    )
    cleaned = cleaning.clean_cards(raw)
    assert [tuple(r) for r in cleaned.kept.collect()] == [("4001", "09/26", "Visa", dt.date(2020, 4, 3))]
    assert sorted(r.reject_reason for r in cleaned.rejected.collect()) == ["card_number_not_digits", "missing_cell"]


def test_products_published_columns(spark, data_dir):
    products = RawStar(spark, f"{data_dir}/sf0.001").products
    assert products.columns == [
        "product_name", "product_price", "weight_in_kg", "category", "EAN", "date_added", "uuid",
        "still_available", "product_code", "weight_class",
    ]
    nulls = products.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in products.columns[:-1]]).first()
    assert all(v == 0 for v in nulls)
