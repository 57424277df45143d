"""UUID keys in canonical form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_GROUPS = r"[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}"
# Standard form, upper case, braces around the whole value, and a hyphen
# after any group of four hex digits (or none at all) are accepted.
UUID_INPUT = r"\A(?:\{" + _HEX_GROUPS + r"\}|" + _HEX_GROUPS + r")\z"
# The canonical form itself: lower-case hex, hyphens 8-4-4-4-12.
CANONICAL = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def is_uuid(col: Column) -> Column:
    """True when the text is a UUID in an accepted input form; null stays null."""
    return col.rlike(UUID_INPUT)


def canonical_uuid(col: Column) -> Column:
    """Lower-case hyphenated 8-4-4-4-12 form of an accepted UUID text.

    Null for a null or a text that is not a UUID; pair with :func:`is_uuid`
    to tell the two apart.  Texts already in canonical form (nearly all of
    them) pass through after one anchored match; only the rest are rebuilt.
    """
    # Hex letters lower-cased and braces and hyphens deleted in one pass (the
    # text is already known to be a UUID, so no other character occurs).
    hex32 = F.translate(col, "ABCDEF{}-", "abcdef")
    canonical = F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )
    return F.when(col.rlike(CANONICAL), col).when(is_uuid(col), canonical)
