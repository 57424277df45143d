"""Round trips: known values written the messy ways the sources write them,
cleaned back, and compared with the originals.  Cases are generated from a
fixed seed and checked in one Spark job per test."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from starmart.functions import canonical_uuid, parse_date, parse_price, weight_to_kg

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]


def render(d: dt.date, layout: str) -> str:
    full, short = MONTHS[d.month - 1], MONTHS[d.month - 1][:3]
    return {
        "iso": f"{d.year}-{d.month:02d}-{d.day:02d}",
        "iso_unpadded": f"{d.year}-{d.month}-{d.day}",
        "slash_ymd": f"{d.year}/{d.month:02d}/{d.day:02d}",
        "y_month_d": f"{d.year} {full} {d.day:02d}",
        "month_y_d": f"{full} {d.year} {d.day:02d}",
        "d_month_y": f"{d.day:02d} {full} {d.year}",
        "y_mon_d": f"{d.year} {short} {d.day:02d}",
        "with_time": f"{d.year}-{d.month:02d}-{d.day:02d} 13:25:00",
        "mdy": f"{d.month:02d}/{d.day:02d}/{d.year}",
        "dmy": f"{d.day:02d}/{d.month:02d}/{d.year}",
    }[layout]


def expected(d: dt.date, layout: str, day_first: bool) -> dt.date:
    # Slash dates are ambiguous when both parts could be a month.
    if layout in ("mdy", "dmy") and d.day <= 12:
        month_first_reading = layout == "mdy"
        if day_first == month_first_reading:
            return dt.date(d.year, d.day, d.month)
    return d


@pytest.mark.parametrize("day_first", [False, True])
def test_dates_round_trip(spark, day_first):
    rnd = random.Random(20240 + day_first)
    layouts = ["iso", "iso_unpadded", "slash_ymd", "y_month_d", "month_y_d", "d_month_y", "y_mon_d", "with_time", "mdy", "dmy"]
    cases = []
    for _ in range(400):
        d = dt.date(1900, 1, 1) + dt.timedelta(days=rnd.randrange(0, 50000))
        layout = rnd.choice(layouts)
        cases.append((render(d, layout), expected(d, layout, day_first)))
    # Impossible or malformed dates read as null.
    bad = ["2004-02-30", "2021-13-01", "1990-08-04 junk", "NULL", "X9AB12CD34", "31/31/2020", "1990-08"]
    cases += [(b, None) for b in bad]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = dict((r.t, r.d) for r in df.select("t", parse_date(F.col("t"), day_first).alias("d")).collect())
    assert all(got[t] == want for t, want in cases)


def test_weights_round_trip(spark):
    rnd = random.Random(7)
    cases = []
    for _ in range(300):
        n, m = rnd.randint(0, 999), rnd.randint(1, 99)
        r = round(rnd.uniform(-50, 500), rnd.randint(1, 3))
        kind = rnd.randrange(10)
        text, kg = [
            (f"{n}kg", float(n)), (f"{n}ml", n / 1000), (f"{n}kg .", float(n)), (f"{n}oz", n / 35.274),
            (f"{n}g", n / 1000), (f"{n} x {m}kg", float(n * m)), (f"{r}g", r / 1000), (f"{r}kg", r),
            (f"{n} x {m}g", n * m / 1000), (f"{n}g .", n / 1000),
        ][kind]
        cases.append((text, kg))
    cases += [(t, None) for t in ["5kg x", "2 kg", "1.5ml", "12KG", " 3kg", "3kg ", "3 x 1.5kg", "lb", ""]]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = dict((r.t, r.kg) for r in df.select("t", weight_to_kg(F.col("t")).alias("kg")).collect())
    for text, kg in cases:
        assert (got[text] is None) if kg is None else got[text] == pytest.approx(kg, rel=1e-12, abs=1e-15), text


def test_prices_round_trip(spark):
    rnd = random.Random(11)
    pennies = [rnd.randrange(0, 10_000_000) for _ in range(300)]
    texts = [f"£{p // 100}.{p % 100:02d}" for p in pennies]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_price(F.col("t")).alias("p")).collect()]
    assert [int(g * 100) for g in got] == pennies


def test_uuids_round_trip(spark):
    rnd = random.Random(5)
    cases = []
    for _ in range(200):
        u = str(uuid.UUID(int=rnd.getrandbits(128)))
        form = rnd.randrange(4)
        text = [u.upper(), "{" + u + "}", u.replace("-", ""), u][form]
        cases.append((text, u))
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = dict((r.t, r.u) for r in df.select("t", canonical_uuid(F.col("t")).alias("u")).collect())
    assert all(got[t] == u for t, u in cases)
