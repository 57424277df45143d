"""Dates written in mixed layouts, and sale moments built from their parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts tried in this order; the first that reads the whole text as a real
# calendar date wins.  Month names are English, full or three-letter.
DATE_LAYOUTS = [
    "y-M-d",
    "y/M/d",
    "y MMMM d",
    "y MMM d",
    "MMMM y d",
    "MMM y d",
    "d MMMM y",
    "d MMM y",
    "y-M-d H:m:s",
]
MONTH_FIRST = ["M/d/y", "d/M/y"]
DAY_FIRST = ["d/M/y", "M/d/y"]


def date_layouts(day_first: bool = False) -> list[str]:
    """The ordered layouts; ``day_first`` swaps the two slash layouts."""
    return DATE_LAYOUTS + (DAY_FIRST if day_first else MONTH_FIRST)


def parse_date(col: Column, day_first: bool = False) -> Column:
    """Parse a mixed-layout date text to ``DateType``; null when no layout reads it.

    Each layout must consume the whole text and name a real date, so
    ``2004-02-30`` and ``2001-07-08 junk`` give null.  A time of day, when
    present, is dropped.
    """
    return F.coalesce(*[F.try_to_date(col, fmt) for fmt in date_layouts(day_first)])


def whole_text_number(col: Column) -> Column:
    """An optionally signed ASCII integer text as bigint, else null."""
    return F.when(col.rlike(r"\A[+-]?[0-9]{1,18}\z"), col.try_cast("bigint"))


def sale_moment(year: Column, month: Column, day: Column, time_of_day: Column) -> Column:
    """``timestamp_ntz`` from year, month and day texts and an ``HH:mm:ss`` time.

    Null unless every part is an integer text and together they name a real
    moment (second 60 and hour 24 are not accepted).
    """
    hms = F.when(time_of_day.rlike(r"\A[0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"), time_of_day)
    hour = F.substring(hms, 1, 2).cast("int")
    minute = F.substring(hms, 4, 2).cast("int")
    second = F.substring(hms, 7, 2).cast("int")
    y, m, d = whole_text_number(year), whole_text_number(month), whole_text_number(day)
    in_range = (
        y.between(1, 9999)
        & m.between(1, 12)
        & d.between(1, 31)
        & hour.between(0, 23)
    )
    return F.when(
        in_range,
        F.try_make_timestamp_ntz(y.cast("int"), m.cast("int"), d.cast("int"), hour, minute, second),
    )
