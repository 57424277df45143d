"""Card journeys against a plain walk through each card's stops; all rows are made up for the test."""

import math
import random
from datetime import datetime, timedelta

import pytest

from starmart.operators.ordering import previous_of_key
from starmart.plans.plausibility import impossible_card_journeys
from starmart.plans.star import Star


class Sales(Star):
    def __init__(self, spark, stores, sales):
        moments = [(f"{k}", str(m.year), str(m.month), str(m.day), m.strftime("%H:%M:%S")) for k, (_, m, _) in enumerate(sales)]
        self.tables = {
            "dim_store_details": spark.createDataFrame(stores, "store_code string, latitude double, longitude double"),
            "dim_date_times": spark.createDataFrame(moments, "date_uuid string, year string, month string, day string, timestamp string"),
            "orders_table": spark.createDataFrame([(card, f"{k}", store) for k, (card, _, store) in enumerate(sales)] * 2, "card_number string, date_uuid string, store_code string"),
        }

    def table(self, name):
        return self.tables[name]


def distance(a, b):
    (x, y), (u, v) = [(math.radians(p), math.radians(q)) for p, q in (a, b)]
    return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2)))


def test_equals_a_plain_walk(spark):
    pick = random.Random(3)
    stores = [(f"s{k % 25:02}", pick.uniform(-90, 90), pick.uniform(-180, 180)) for k in range(28)]  # three codes have two places
    stores += [("s30", 10.0, 180.0), ("s31", 10.0, -180.0), ("web", None, None), ("off", 95.0, 0.0)]
    sales = [
        (pick.choice(["hot", "hot", "hot", "a", "b", None]), datetime(2020, 1, 1) + timedelta(minutes=10 * pick.randrange(9000)), pick.choice(stores)[0])
        for _ in range(1500)
    ] + [("c", datetime(2021, 1, 1), "s30"), ("c", datetime(2021, 1, 1), "s31")]
    stops = {(card, when, code, lat, lon) for card, when, store in sales if card for code, lat, lon in stores if code == store and code not in ("web", "off")}
    want, last = {}, None
    for stop in sorted(stops):
        if last and last[0] == stop[0]:
            km, hours = distance(last[3:], stop[3:]), (stop[1] - last[1]).total_seconds() / 3600
            if last[3:] != stop[3:] and (not hours or km > 1000 * hours):
                want[stop] = (last[1], last[2], pytest.approx(km, abs=1e-6))
        last = stop
    found = impossible_card_journeys(Sales(spark, stores, sales)).collect()
    assert len(found) == len(want) > 100
    assert {tuple(row)[:5]: tuple(row)[5:] for row in found} == want
    assert ("c", datetime(2021, 1, 1), "s31", 10.0, -180.0) in want


def test_previous_crosses_empty_partitions(spark):
    rows = spark.createDataFrame([("a", k) for k in range(40)] + [("b", 7), (None, 1), (None, 2)], "key string, at int")
    found = {(r.key, r.at): r.previous and r.previous.at for r in previous_of_key(rows, "key", ["at"], partitions=13).collect()}
    assert found == {("a", k): k - 1 if k else None for k in range(40)} | {("b", 7): None, (None, 1): None, (None, 2): 1}


def test_no_sales(spark):
    star = Sales(spark, [("s", 0.0, 0.0)], [("c", datetime(2021, 1, 1), "s")])
    star.tables["orders_table"] = star.orders.limit(0)
    assert impossible_card_journeys(star).count() == 0
