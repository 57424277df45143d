"""Column expressions used by the cleaners and the reports.

Every function takes and returns a ``pyspark.sql.Column`` built from native
Spark functions, so it stays inside whole-stage code generation.
"""

from starmart.functions.dates import parse_date, sale_moment
from starmart.functions.keys import canonical_uuid, is_uuid
from starmart.functions.labels import availability, channel_label, country_label, weight_class
from starmart.functions.numbers import (
    decimal_or_null,
    digits_only,
    parse_price,
    strip_leading_zeros,
    whole_number,
)
from starmart.functions.text import (
    flatten_address,
    has_letter,
    has_unicode_digit,
    is_ascii_number,
    is_sentinel,
    longer_than,
    replace_all,
)
from starmart.functions.weights import WEIGHT_NOTATIONS, weight_notation, weight_to_kg

__all__ = [
    "WEIGHT_NOTATIONS",
    "availability",
    "canonical_uuid",
    "channel_label",
    "country_label",
    "decimal_or_null",
    "digits_only",
    "flatten_address",
    "has_letter",
    "has_unicode_digit",
    "is_ascii_number",
    "is_sentinel",
    "is_uuid",
    "longer_than",
    "parse_date",
    "parse_price",
    "replace_all",
    "sale_moment",
    "strip_leading_zeros",
    "weight_class",
    "weight_notation",
    "weight_to_kg",
    "whole_number",
]
