"""Text predicates and edits.

Regular expressions are anchored with ``\\A`` and ``\\z`` because ``$`` also
matches before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_sentinel(col: Column, token: str = "NULL") -> Column:
    """True when the text is exactly ``token`` (case-sensitive); false for a real null."""
    return F.coalesce(col == F.lit(token), F.lit(False))


def has_unicode_digit(col: Column) -> Column:
    """True when the text holds any Unicode decimal digit (general category Nd)."""
    return F.coalesce(col.rlike(r"\p{Nd}"), F.lit(False))


def has_letter(col: Column) -> Column:
    """True when the text holds any Unicode letter."""
    return F.coalesce(col.rlike(r"\p{L}"), F.lit(False))


def is_ascii_number(col: Column) -> Column:
    """True for a non-empty text made only of ASCII digits."""
    return F.coalesce(col.rlike(r"\A[0-9]+\z"), F.lit(False))


def longer_than(col: Column, limit: int) -> Column:
    """True when the text has more than ``limit`` characters; false for null."""
    return F.coalesce(F.char_length(col) > F.lit(limit), F.lit(False))


def replace_all(col: Column, pairs: list[tuple[str, str]]) -> Column:
    """Replace every occurrence of each literal substring, in the given order."""
    out = col
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def flatten_address(col: Column) -> Column:
    """One-line address: each newline becomes ', ' and every '/' is deleted."""
    return replace_all(col, [("\n", ", "), ("/", "")])
