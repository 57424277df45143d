"""Numbers held in text: prices, coordinates, counts and card numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number with nothing around it.
PLAIN_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def decimal_or_null(col: Column) -> Column:
    """The text as a double when it is a plain decimal number, else null.

    The guard keeps out texts that a bare cast would accept, such as
    ``NaN``, ``1d`` or ``12F``.
    """
    return F.when(col.rlike(PLAIN_DECIMAL), col.try_cast("double"))


def digits_only(col: Column) -> Column:
    """Delete every character that is not an ASCII digit (``3n9`` gives ``39``)."""
    return F.regexp_replace(col, r"[^0-9]", "")


def whole_number(col: Column, type_name: str = "bigint") -> Column:
    """An unsigned ASCII digit text as an integer of ``type_name``; null when it
    is not one or does not fit."""
    return F.when(col.rlike(r"\A[0-9]+\z"), col.try_cast(type_name))


def strip_leading_zeros(col: Column) -> Column:
    """Remove leading zeros from a digit text, keeping a lone ``0``."""
    return F.regexp_replace(col, r"\A0+(?=[0-9])", "")


def parse_price(col: Column, currency: str = "£") -> Column:
    """A price text as ``decimal(12,2)``.

    Every currency sign is deleted; the rest must be a plain decimal number,
    which is rounded half-up to pennies.  Anything else, or a value too large
    for ``decimal(12,2)``, gives null.
    """
    text = F.translate(col, currency, "")
    exact = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(38,18)"))
    return F.round(exact, 2).try_cast("decimal(12,2)")
