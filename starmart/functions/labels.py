"""Derived labels: weight class, availability, country names and sales channel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country names for store country codes; every other code, or null, is the
# online store.
COUNTRY_NAMES = {"DE": "Germany", "US": "America", "GB": "United Kingdom"}
OTHER_COUNTRY = "Online"


def weight_class(kg: Column) -> Column:
    """Light under 2 kg, Mid-Sized under 40, Heavy under 140, else Truck_Required;
    null stays null."""
    return (
        F.when(kg < 2, F.lit("Light"))
        .when(kg < 40, F.lit("Mid-Sized"))
        .when(kg < 140, F.lit("Heavy"))
        .when(kg >= 140, F.lit("Truck_Required"))
    )


def availability(removed: Column) -> Column:
    """False only when the text is exactly ``Removed``; true otherwise, null included."""
    return ~removed.eqNullSafe(F.lit("Removed"))


def country_label(code: Column) -> Column:
    """Country name for a store country code (exact, case-sensitive)."""
    out = None
    for key, name in COUNTRY_NAMES.items():
        cond = code == F.lit(key)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(OTHER_COUNTRY))


def channel_label(store_type: Column) -> Column:
    """``Web`` for the web portal store type, ``Offline`` for anything else, null included."""
    return F.when(store_type.eqNullSafe(F.lit("Web Portal")), F.lit("Web")).otherwise(F.lit("Offline"))
