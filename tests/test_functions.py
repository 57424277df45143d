"""Column expressions, one case per branch and boundary, nulls included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    availability,
    canonical_uuid,
    digits_only,
    flatten_address,
    has_letter,
    has_unicode_digit,
    is_ascii_number,
    is_sentinel,
    longer_than,
    parse_date,
    parse_price,
    replace_all,
    sale_moment,
    strip_leading_zeros,
    weight_class,
    weight_notation,
    weight_to_kg,
    whole_number,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, values, fn, dtype="string"):
    rows = one_col(spark, values, dtype).select(F.col("v"), fn(F.col("v")).alias("out")).collect()
    return {r.v: r.out for r in rows}


def test_sentinel_only_exact_text(spark):
    out = apply(spark, ["NULL", "null", "NULLS", None], is_sentinel)
    assert out == {"NULL": True, "null": False, "NULLS": False, None: False}


def test_unicode_digit(spark):
    out = apply(spark, ["Ada", "O'Neil", "", "A1", "x٣"], has_unicode_digit)
    assert out == {"Ada": False, "O'Neil": False, "": False, "A1": True, "x٣": True}


def test_letters(spark):
    out = apply(spark, ["22:00:06", "NULL", "X9AB", "12:0é:00"], has_letter)
    assert out == {"22:00:06": False, "NULL": True, "X9AB": True, "12:0é:00": True}


def test_card_noise_then_numeric(spark):
    rows = one_col(spark, ["??4001", "40?01", "???", "40 01", "card_number"]).select(
        "v", is_ascii_number(F.translate("v", "?", "")).alias("ok"), F.translate("v", "?", "").alias("digits")
    ).collect()
    out = {r.v: (r.ok, r.digits) for r in rows}
    assert out["??4001"] == (True, "4001")
    assert out["40?01"] == (True, "4001")
    assert not out["???"][0] and not out["40 01"][0] and not out["card_number"][0]


def test_repairs(spark):
    fix = lambda c: replace_all(c, [("GGB", "GB"), ("eeEurope", "Europe"), ("eeAmerica", "America")])
    out = apply(spark, ["GGB", "GBB", "eeEurope", "eeAmerica", None], fix)
    assert out == {"GGB": "GB", "GBB": "GBB", "eeEurope": "Europe", "eeAmerica": "America", None: None}


def test_flatten_address(spark):
    out = apply(spark, ["1/2 High St\nYork"], flatten_address)
    assert out == {"1/2 High St\nYork": "12 High St, York"}


def test_staff_digits(spark):
    out = apply(spark, ["J78", "3n9", "-1.5", "abc", "40000"], lambda c: whole_number(digits_only(c), "smallint"))
    assert out == {"J78": 78, "3n9": 39, "-1.5": 15, "abc": None, "40000": None}


def test_price(spark):
    out = apply(spark, ["£9.99", "9.99", "£1,000.00", "$5", "£0.005", "£12", None], parse_price)
    assert out == {
        "£9.99": Decimal("9.99"), "9.99": Decimal("9.99"), "£1,000.00": None, "$5": None,
        "£0.005": Decimal("0.01"), "£12": Decimal("12.00"), None: None,
    }


KNOWN_WEIGHTS = {
    "2kg": 2.0, "500ml": 0.5, "3kg .": 3.0, "16oz": 16 / 35.274, "250g": 0.25, "2 x 3kg": 6.0,
    "12.5g": 0.0125, "1.6kg": 1.6, "12 x 100g": 1.2, "77g .": 0.077, "-5g": -0.005, "+1.5kg": 1.5,
}
UNKNOWN_WEIGHTS = ["1.5ml", "1.5oz", "2 x 1.5kg", "2 x 250ml", "1.5kg .", "2KG", "2 kg", ".5kg", "1lb", "5kg x", "nan", "", " 2kg"]


def test_weights_known(spark):
    out = apply(spark, list(KNOWN_WEIGHTS), weight_to_kg)
    for text, kg in KNOWN_WEIGHTS.items():
        assert out[text] == pytest.approx(kg, rel=1e-15), text


def test_weights_unknown(spark):
    out = apply(spark, UNKNOWN_WEIGHTS + [None], weight_to_kg)
    assert all(v is None for v in out.values())


def test_weight_notation_names(spark):
    out = apply(spark, ["2kg", "3kg .", "12.5g", "2 x 3kg", "1lb", None], weight_notation)
    assert out == {"2kg": "Nkg", "3kg .": "Nkg .", "12.5g": "Rg", "2 x 3kg": "N x Mkg", "1lb": "unknown", None: "missing"}


def test_dates_month_first(spark):
    out = apply(
        spark,
        ["1968 October 16", "January 1951 27", "2001/07/28", "03/04/2020", "13/04/2020", "2001-02-30",
         "1990-08-04 13:25:00", "04 Aug 1990", "1968", "2001-07-08 junk", None],
        parse_date,
    )
    assert out["1968 October 16"] == dt.date(1968, 10, 16)
    assert out["January 1951 27"] == dt.date(1951, 1, 27)
    assert out["2001/07/28"] == dt.date(2001, 7, 28)
    assert out["03/04/2020"] == dt.date(2020, 3, 4)
    assert out["13/04/2020"] == dt.date(2020, 4, 13)
    assert out["1990-08-04 13:25:00"] == dt.date(1990, 8, 4)
    assert out["04 Aug 1990"] == dt.date(1990, 8, 4)
    assert out["2001-02-30"] is None and out["1968"] is None and out["2001-07-08 junk"] is None
    assert out[None] is None


def test_dates_day_first(spark):
    out = apply(spark, ["03/04/2020", "2020-03-04"], lambda c: parse_date(c, day_first=True))
    assert out == {"03/04/2020": dt.date(2020, 4, 3), "2020-03-04": dt.date(2020, 3, 4)}


def test_weight_class_edges(spark):
    out = apply(spark, [1.999, 2.0, 39.999, 40.0, 139.999, 140.0, None], weight_class, "double")
    assert out == {
        1.999: "Light", 2.0: "Mid-Sized", 39.999: "Mid-Sized", 40.0: "Heavy", 139.999: "Heavy",
        140.0: "Truck_Required", None: None,
    }


def test_availability(spark):
    out = apply(spark, ["Removed", "removed", "Available", None], availability)
    assert out == {"Removed": False, "removed": True, "Available": True, None: True}


def test_length_rule(spark):
    out = apply(spark, ["GBR", "GBRX", None], lambda c: longer_than(c, 3))
    assert out == {"GBR": False, "GBRX": True, None: False}


def test_uuid_forms(spark):
    canonical = "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"
    forms = [
        "A0EEBC99-9C0B-4EF8-BB6D-6BB9BD380A11", "{a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11}",
        "a0eebc999c0b4ef8bb6d6bb9bd380a11", "a0ee-bc99-9c0b-4ef8-bb6d-6bb9-bd38-0a11", canonical,
    ]
    out = apply(spark, forms + ["a0eebc999c0b4ef8bb6d6bb9bd380a1", "{a0eebc999c0b4ef8bb6d6bb9bd380a11", None], canonical_uuid)
    assert all(out[f] == canonical for f in forms)
    assert out["a0eebc999c0b4ef8bb6d6bb9bd380a1"] is None
    assert out["{a0eebc999c0b4ef8bb6d6bb9bd380a11"] is None


def test_leading_zeros(spark):
    out = apply(spark, ["0004001", "000", "4001"], strip_leading_zeros)
    assert out == {"0004001": "4001", "000": "0", "4001": "4001"}


def test_sale_moment(spark):
    df = spark.createDataFrame(
        [("2020", "2", "29", "23:59:59"), ("2021", "2", "29", "00:00:00"), ("2020", "12", "31", "24:00:00"),
         ("2020", "1", "1", "12:00:60"), ("2020", "07", "09", "01:02:03"), ("x", "1", "1", "00:00:00")],
        "y string, m string, d string, t string",
    )
    out = [r.m for r in df.select(sale_moment(F.col("y"), F.col("m"), F.col("d"), F.col("t")).alias("m")).collect()]
    assert out == [dt.datetime(2020, 2, 29, 23, 59, 59), None, None, None, dt.datetime(2020, 7, 9, 1, 2, 3), None]
