"""Product weights written in ten notations, converted to kilograms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted weight notations in matching order.  Each entry is the
# notation's name, its pattern (whole text, case-sensitive, untrimmed; N and M
# unsigned integers, R a signed decimal), and the divisor that turns the
# captured number (or the product of the two captured numbers) into kilograms.
WEIGHT_NOTATIONS: list[tuple[str, str, float]] = [
    ("Nkg", r"\A([0-9]+)kg\z", 1.0),
    ("Nml", r"\A([0-9]+)ml\z", 1000.0),
    ("Nkg .", r"\A([0-9]+)kg \.\z", 1.0),
    ("Noz", r"\A([0-9]+)oz\z", 35.274),
    ("Ng", r"\A([0-9]+)g\z", 1000.0),
    ("N x Mkg", r"\A([0-9]+) x ([0-9]+)kg\z", 1.0),
    ("Rg", r"\A([+-]?[0-9]+(?:\.[0-9]+)?)g\z", 1000.0),
    ("Rkg", r"\A([+-]?[0-9]+(?:\.[0-9]+)?)kg\z", 1.0),
    ("N x Mg", r"\A([0-9]+) x ([0-9]+)g\z", 1000.0),
    ("Ng .", r"\A([0-9]+)g \.\z", 1000.0),
]


def _kilograms(col: Column, pattern: str, divisor: float) -> Column:
    amount = F.regexp_extract(col, pattern, 1).try_cast("double")
    if " x " in pattern:
        amount = amount * F.regexp_extract(col, pattern, 2).try_cast("double")
    return amount if divisor == 1.0 else amount / F.lit(divisor)


def weight_to_kg(col: Column) -> Column:
    """Kilograms for a weight text in a known notation, else null."""
    out = None
    for _, pattern, divisor in WEIGHT_NOTATIONS:
        branch = _kilograms(col, pattern, divisor)
        out = F.when(col.rlike(pattern), branch) if out is None else out.when(col.rlike(pattern), branch)
    return out


def weight_notation(col: Column) -> Column:
    """The name of the first notation the weight fits, ``unknown`` for any
    other text and ``missing`` for null."""
    out = F.when(col.isNull(), F.lit("missing"))
    for name, pattern, _ in WEIGHT_NOTATIONS:
        out = out.when(col.rlike(pattern), F.lit(name))
    return out.otherwise(F.lit("unknown"))
