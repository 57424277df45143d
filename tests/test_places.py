"""Nearest stores against all pairs: clusters, poles, the date line, shared places and codes."""

import math
import random

import pytest

from starmart.plans.places import nearest_stores
from starmart.plans.star import Star


class Stores(Star):
    def __init__(self, spark, rows):
        self.rows = spark.createDataFrame(rows, "store_code string, latitude double, longitude double")

    def table(self, name):
        return self.rows


def distance(a, b):
    (x, y), (u, v) = [(math.radians(p), math.radians(q)) for p, q in (a, b)]
    chord = math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, chord)))


def plain(rows):
    out = {}
    for code, *place in rows:
        found = [(round(distance(place, other), 9), name) for name, *other in rows if name != code]
        out[code, *place] = min(found, default=(None, None))
    return out


def test_nearest_equals_all_pairs(spark):
    pick = random.Random(8)
    rows = [(f"town{k % 70:02}", 50 + pick.random() / 50, 8 + pick.random() / 50) for k in range(150)]  # codes repeat at other places
    rows += [(f"far{k}", pick.uniform(-90, 90), pick.uniform(-180, 180)) for k in range(25)]
    rows += [("west", 0.0, 179.9), ("east", 0.0, -179.9), ("pole", 89.9, 10.0), ("over", 89.9, -170.0), ("pole", 90.0, 0.0), ("south", -90.0, 180.0)]
    rows += [(f"mall{k}", 10.0, 10.0) for k in range(5)] + [("left", -40.0, 99.0), ("mid", -40.0, 100.0), ("right", -40.0, 101.0)]
    odd = [("web", None, None), (None, 1.0, 1.0), ("off", 91.0, 0.0), ("off", 0.0, -180.5), ("nan", float("nan"), 1.0), rows[0]]
    found = {(r.store_code, r.latitude, r.longitude): (round(r.distance_km, 9), r.nearest_store_code) for r in nearest_stores(Stores(spark, rows + odd)).collect()}
    want = plain(rows)
    assert found.keys() == want.keys()
    for store, (km, code) in want.items():
        assert found[store][0] == pytest.approx(km, abs=1e-6) and found[store][1] == code, store


def test_stores_without_another(spark):
    assert [tuple(r) for r in nearest_stores(Stores(spark, [("a", 1.0, 2.0), ("a", 3.0, 4.0)])).where("nearest_store_code is null and distance_km is null").orderBy("latitude").collect()] == [
        ("a", 1.0, 2.0, None, None), ("a", 3.0, 4.0, None, None)]
    assert nearest_stores(Stores(spark, [("web", None, None)])).count() == 0
