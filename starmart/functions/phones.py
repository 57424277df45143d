"""Phone numbers recorded in many layouts, as one international form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calling codes of the countries that customers are registered in.
CALLING_CODES = {"GB": "44", "DE": "49", "US": "1"}
_EXTENSION = r"[xX]([0-9]+)\z"
_MOST_DIGITS = 15


def phone_extension(phone: Column) -> Column:
    """The digits after a final ``x``, else null."""
    return F.nullif(F.regexp_extract(phone, _EXTENSION, 1), F.lit(""))


def international_number(phone: Column, country_code: Column) -> Column:
    """``+``, calling code and number of a phone text, without its extension.

    A number that starts with ``+`` or ``00`` names its calling code; a ``(0)`` in it is
    only dialled within the country and leaves.  Any other loses one leading 0 and takes the
    country's code.  Null for a text with other characters than digits, spaces and
    ``.-()``, without digits, without a known code, or with over 15 digits.
    """
    text = F.regexp_replace(phone, _EXTENSION, "")
    readable = text.rlike(r"\A\+?[0-9 .()\-]*\z")
    abroad = F.regexp_replace(F.regexp_replace(text, r"\A(\+|00)", ""), r"\A(.*?)\(0\)", "$1")
    digits = lambda part: F.nullif(F.regexp_replace(part, r"[^0-9]", ""), F.lit(""))
    at_home = F.nullif(F.regexp_replace(digits(text), r"\A0", ""), F.lit(""))
    code = F.lit(None).cast("string")
    for country, calling_code in CALLING_CODES.items():
        code = F.when(country_code == country, F.lit(calling_code)).otherwise(code)
    number = F.when(text.rlike(r"\A(\+|00)"), digits(abroad)).otherwise(F.concat(code, at_home))
    return F.when(readable & (F.length(number) <= _MOST_DIGITS), F.concat(F.lit("+"), number))
