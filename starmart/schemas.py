"""Declared raw schemas of the six retail sources and the star's key layout."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


RAW_SCHEMAS: dict[str, StructType] = {
    "legacy_users": StructType(
        [StructField("index", LongType(), True)]
        + _text(
            "first_name", "last_name", "date_of_birth", "company", "email_address",
            "address", "country", "country_code", "phone_number", "join_date", "user_uuid",
        )
    ),
    "card_details": StructType(
        _text("doc_path")
        + [StructField("page", IntegerType(), True), StructField("row_on_page", IntegerType(), True)]
        + _text("card_number", "expiry_date", "card_provider", "date_payment_confirmed")
    ),
    "store_details": StructType(
        [StructField("index", LongType(), True)]
        + _text(
            "address", "longitude", "lat", "locality", "store_code", "staff_numbers",
            "opening_date", "store_type", "latitude", "country_code", "continent",
        )
    ),
    "products": StructType(
        [StructField("unnamed_0", LongType(), True)]
        + _text(
            "product_name", "product_price", "weight", "category", "EAN", "date_added",
            "uuid", "removed", "product_code",
        )
    ),
    "date_details": StructType(
        _text("source_file", "row_key", "timestamp", "month", "year", "day", "time_period", "date_uuid")
    ),
    "orders_table": StructType(
        [StructField("level_0", LongType(), True), StructField("index", LongType(), True)]
        + _text("date_uuid", "first_name", "last_name", "user_uuid")
        + [StructField("card_number", LongType(), True)]
        + _text("store_code", "product_code")
        + [StructField("col_1", DoubleType(), True), StructField("product_quantity", LongType(), True)]
    ),
}

# Published star tables: name, source table, and primary key (None for the fact).
STAR_TABLES: list[tuple[str, str, str | None]] = [
    ("dim_users", "legacy_users", "user_uuid"),
    ("dim_card_details", "card_details", "card_number"),
    ("dim_store_details", "store_details", "store_code"),
    ("dim_products", "products", "product_code"),
    ("orders_table", "orders_table", None),
    ("dim_date_times", "date_details", "date_uuid"),
]

# Foreign keys of the fact: column of orders_table -> dimension holding it.
FOREIGN_KEYS: list[tuple[str, str]] = [
    ("card_number", "dim_card_details"),
    ("date_uuid", "dim_date_times"),
    ("product_code", "dim_products"),
    ("store_code", "dim_store_details"),
    ("user_uuid", "dim_users"),
]
