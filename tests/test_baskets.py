"""Frequent product pairs against brute-force counting."""

import itertools
import random
from collections import Counter

import pytest

from starmart.plans.baskets import frequent_product_pairs
from starmart.plans.star import Star


class FactOnly(Star):
    def __init__(self, orders):
        self.orders_df = orders

    def table(self, name):
        assert name == "orders_table"
        return self.orders_df


def brute_force(rows, k):
    baskets = {}
    for basket, product in rows:
        if basket is not None and product is not None:
            baskets.setdefault(basket, set()).add(product)
    counts = Counter()
    for items in baskets.values():
        counts.update(itertools.combinations(sorted(items), 2))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))
    return [(a, b, n) for (a, b), n in ranked[:k]]


@pytest.mark.parametrize("initial", [2, 5, 1000])
def test_pairs_match_brute_force(spark, initial):
    rnd = random.Random(3)
    products = [f"P{i:02d}" for i in range(30)]
    weights = [1.0 / (i + 1) for i in range(30)]
    rows = []
    for b in range(300):
        for _ in range(rnd.randint(1, 4)):
            rows.append((f"B{b:03d}", rnd.choices(products, weights)[0]))
    # One hot basket holding every product, repeated lines and rows without keys.
    rows += [("HOT", p) for p in products] * 3
    rows += [(None, "P01"), ("B001", None)]
    df = spark.createDataFrame(rows, "date_uuid string, product_code string")
    got = [tuple(r) for r in frequent_product_pairs(FactOnly(df), k=20, initial_candidates=initial).collect()]
    assert got == brute_force(rows, 20)


def test_fewer_pairs_than_k(spark):
    rows = [("B1", "A"), ("B1", "B"), ("B2", "C")]
    df = spark.createDataFrame(rows, "date_uuid string, product_code string")
    assert [tuple(r) for r in frequent_product_pairs(FactOnly(df), initial_candidates=2).collect()] == [("A", "B", 1)]
