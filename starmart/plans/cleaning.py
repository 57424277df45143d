"""Cleaners turning each raw source into a star table plus its rejected rows.

Every cleaner is a single narrow projection of its source: rows are tested
against ordered rules, the first failing rule names the reason a row leaves,
and kept rows are projected to the published columns.  No cleaner shuffles,
except the sale-time loader, which collapses rows delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    availability,
    canonical_uuid,
    decimal_or_null,
    digits_only,
    flatten_address,
    has_letter,
    has_unicode_digit,
    is_ascii_number,
    is_sentinel,
    is_uuid,
    longer_than,
    parse_date,
    parse_price,
    replace_all,
    sale_moment,
    strip_leading_zeros,
    weight_class,
    weight_to_kg,
    whole_number,
)
from starmart.operators.rows import Cleaned, split_by_rules

c = F.col


def _unparseable(raw: str, parsed: str) -> F.Column:
    return c(raw).isNotNull() & c(parsed).isNull()


def _bad_uuid(name: str) -> F.Column:
    return c(name).isNotNull() & ~is_uuid(c(name))


USER_COLUMNS = [
    "first_name", "last_name", "date_of_birth", "company", "email_address", "address",
    "country", "country_code", "phone_number", "join_date", "user_uuid",
]


def clean_users(raw: DataFrame) -> Cleaned:
    """Legacy users to ``dim_users``.

    Rows whose first name is null, the text ``NULL`` or holds a digit are
    junk and leave; unreadable dates and malformed UUIDs are rejected.  Text
    is lower-cased, addresses flattened to one line, ``GGB`` repaired to ``GB``.
    """
    d = raw.withColumns(
        {
            "_dob": parse_date(c("date_of_birth")),
            "_joined": parse_date(c("join_date")),
            "_code": replace_all(c("country_code"), [("GGB", "GB")]),
        }
    )
    rules = [
        ("first_name_null", c("first_name").isNull()),
        ("first_name_sentinel", is_sentinel(c("first_name"))),
        ("first_name_has_digit", has_unicode_digit(c("first_name"))),
        ("date_of_birth_unparseable", _unparseable("date_of_birth", "_dob")),
        ("join_date_unparseable", _unparseable("join_date", "_joined")),
        ("user_uuid_invalid", _bad_uuid("user_uuid")),
        ("name_too_long", longer_than(c("first_name"), 255) | longer_than(c("last_name"), 255)),
        ("country_code_too_long", longer_than(c("_code"), 3)),
    ]
    output = [
        F.lower(c("first_name")).alias("first_name"),
        F.lower(c("last_name")).alias("last_name"),
        c("_dob").alias("date_of_birth"),
        F.lower(c("company")).alias("company"),
        F.lower(c("email_address")).alias("email_address"),
        flatten_address(F.lower(c("address"))).alias("address"),
        c("country"),
        c("_code").alias("country_code"),
        c("phone_number"),
        c("_joined").alias("join_date"),
        canonical_uuid(c("user_uuid")).alias("user_uuid"),
    ]
    return split_by_rules(d, raw.columns, rules, output)


CARD_CELLS = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]


def clean_cards(raw: DataFrame) -> Cleaned:
    """Card rows extracted from every document page to ``dim_card_details``.

    Rows with an empty cell leave; ``?`` marks are deleted from card numbers,
    and what is not then all digits (repeated page headers, junk) leaves.
    Payment dates are read day first.
    """
    d = raw.withColumns(
        {
            "_digits": F.translate(c("card_number"), "?", ""),
            "_paid": parse_date(c("date_payment_confirmed"), day_first=True),
        }
    ).withColumn("_card", strip_leading_zeros(c("_digits")))
    rules = [
        ("missing_cell", F.greatest(*[c(x).isNull() for x in CARD_CELLS])),
        ("card_number_not_digits", ~is_ascii_number(c("_digits"))),
        ("card_number_too_long", longer_than(c("_card"), 19)),
        ("payment_date_unparseable", _unparseable("date_payment_confirmed", "_paid")),
        ("expiry_date_too_long", longer_than(c("expiry_date"), 5)),
    ]
    output = [
        c("_card").alias("card_number"),
        c("expiry_date"),
        c("card_provider"),
        c("_paid").alias("date_payment_confirmed"),
    ]
    return split_by_rules(d, raw.columns, rules, output)


def clean_stores(raw: DataFrame) -> Cleaned:
    """Store records to ``dim_store_details``, the web portal included.

    Junk records (address ``NULL``, or a digit in the continent) leave;
    continents lose a stray ``ee`` prefix; coordinates that are not plain
    numbers become null; staff counts keep only their digits.
    """
    d = raw.withColumns(
        {
            "_opened": parse_date(c("opening_date")),
            "_staff": whole_number(digits_only(c("staff_numbers")), "smallint"),
            "_continent": replace_all(c("continent"), [("eeEurope", "Europe"), ("eeAmerica", "America")]),
        }
    )
    rules = [
        ("address_sentinel", is_sentinel(c("address"))),
        ("continent_has_digit", has_unicode_digit(c("continent"))),
        ("address_null", c("address").isNull()),
        ("continent_null", c("continent").isNull()),
        ("opening_date_unparseable", _unparseable("opening_date", "_opened")),
        ("staff_numbers_invalid", c("_staff").isNull()),
        (
            "text_too_long",
            longer_than(c("store_code"), 14)
            | longer_than(c("country_code"), 3)
            | longer_than(c("locality"), 255)
            | longer_than(c("store_type"), 255)
            | longer_than(c("_continent"), 255),
        ),
    ]
    output = [
        flatten_address(c("address")).alias("address"),
        decimal_or_null(c("longitude")).alias("longitude"),
        c("locality"),
        c("store_code"),
        c("_staff").alias("staff_numbers"),
        c("_opened").alias("opening_date"),
        c("store_type"),
        decimal_or_null(c("latitude")).alias("latitude"),
        c("country_code"),
        c("_continent").alias("continent"),
    ]
    return split_by_rules(d, raw.columns, rules, output)


def clean_products(raw: DataFrame, carry: tuple[str, ...] = ()) -> Cleaned:
    """The product catalogue to ``dim_products``.

    Weights become kilograms by notation, prices become ``decimal(12,2)``,
    ``removed`` becomes the boolean ``still_available`` and a weight class is
    derived.  A line missing any published value leaves.  Source columns
    named in ``carry`` (such as the row id ``unnamed_0``) are kept in front.
    """
    d = raw.withColumns(
        {
            "_kg": weight_to_kg(c("weight")),
            "_price": parse_price(c("product_price")),
            "_added": parse_date(c("date_added")),
        }
    )
    rules = [
        ("unknown_weight", c("_kg").isNull()),
        ("invalid_price", c("_price").isNull()),
        (
            "missing_value",
            F.greatest(*[c(x).isNull() for x in ["product_name", "category", "EAN", "date_added", "uuid", "product_code"]]),
        ),
        ("date_added_unparseable", c("_added").isNull()),
        ("uuid_invalid", _bad_uuid("uuid")),
    ]
    output = [c(x) for x in carry] + [
        c("product_name"),
        c("_price").alias("product_price"),
        c("_kg").alias("weight_in_kg"),
        c("category"),
        c("EAN"),
        c("_added").alias("date_added"),
        canonical_uuid(c("uuid")).alias("uuid"),
        availability(c("removed")).alias("still_available"),
        c("product_code"),
        weight_class(c("_kg")).alias("weight_class"),
    ]
    return split_by_rules(d, raw.columns, rules, output)


def conform_orders(raw: DataFrame) -> Cleaned:
    """Order lines to the fact ``orders_table``; every valid row is kept, repeats included.

    Leftover columns are dropped, UUIDs canonicalised, card numbers become
    digit text (matching the card dimension) and quantities small integers.
    """
    rules = [
        ("uuid_invalid", _bad_uuid("date_uuid") | _bad_uuid("user_uuid")),
        (
            "quantity_out_of_range",
            c("product_quantity").isNotNull() & ~c("product_quantity").between(-32768, 32767),
        ),
        ("code_too_long", longer_than(c("store_code"), 14) | longer_than(c("product_code"), 14)),
    ]
    output = [
        canonical_uuid(c("date_uuid")).alias("date_uuid"),
        canonical_uuid(c("user_uuid")).alias("user_uuid"),
        c("card_number").cast("string").alias("card_number"),
        c("store_code"),
        c("product_code"),
        c("product_quantity").try_cast("smallint").alias("product_quantity"),
    ]
    return split_by_rules(raw, raw.columns, rules, output)


SALE_TIME_COLUMNS = ["timestamp", "month", "year", "day", "time_period", "date_uuid"]


def sale_time_rules_and_output(raw: DataFrame) -> tuple[DataFrame, list, list]:
    d = raw.withColumn("_moment", sale_moment(c("year"), c("month"), c("day"), c("timestamp")))
    rules = [
        ("timestamp_null", c("timestamp").isNull()),
        ("timestamp_has_letter", has_letter(c("timestamp"))),
        ("not_a_real_moment", c("_moment").isNull()),
        ("time_period_too_long", longer_than(c("time_period"), 12)),
        ("date_uuid_invalid", _bad_uuid("date_uuid")),
    ]
    output = [
        c("timestamp"),
        c("month").try_cast("int").cast("string").alias("month"),
        c("year").try_cast("int").cast("string").alias("year"),
        c("day").try_cast("int").cast("string").alias("day"),
        c("time_period"),
        canonical_uuid(c("date_uuid")).alias("date_uuid"),
    ]
    return d, rules, output


def clean_sale_time_rows(raw: DataFrame, keep_source: bool = False) -> Cleaned:
    """Sale-time rows cleaned one by one, before repeated deliveries collapse.

    With ``keep_source`` the kept rows also carry ``source_file``, ``row_key``
    and the parsed ``sale_moment``, for audits of the delivery order.
    """
    d, rules, output = sale_time_rules_and_output(raw)
    if keep_source:
        output = [c("source_file"), c("row_key")] + output + [c("_moment").alias("sale_moment")]
    return split_by_rules(d, raw.columns, rules, output)


def clean_sale_times(raw: DataFrame) -> Cleaned:
    """Sale moments to ``dim_date_times``: one row per distinct cleaned sale.

    Parts of the date become plain integer text (``07`` gives ``7``).  A sale
    delivered again in a later file, identical once cleaned, appears once; the
    collapse pre-aggregates on each partition before its shuffle, so a sale
    repeated many times does not load one task.
    """
    rows = clean_sale_time_rows(raw)
    return Cleaned(rows.kept.dropDuplicates(SALE_TIME_COLUMNS), rows.rejected)
