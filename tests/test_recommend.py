"""Recommendations against the best-seller list, for made-up customers with tastes of their own."""

import random

from starmart.plans.recommend import recommend_products
from starmart.plans.star import Star


class Shop(Star):
    def __init__(self, spark, purchases, products):
        self.tables = {
            "orders_table": spark.createDataFrame(purchases, "user_uuid string, product_code string"),
            "dim_products": spark.createDataFrame(products, "product_code string, still_available boolean"),
        }

    def table(self, name):
        return self.tables[name]


def test_recommendations_beat_best_sellers_on_held_out_purchases(spark):
    pick = random.Random(4)
    products = [f"p{k:02}" for k in range(60)]
    wants = {f"u{k:03}": pick.sample(products[k % 4 :: 4], 7) + pick.sample(products[:6], 2) for k in range(300)}
    held_out = {user: own[0] for user, own in wants.items()}
    known = [(user, product) for user, own in wants.items() for product in set(own) - {held_out[user]}]
    known += known[:50] + [("old", "gone"), (None, "p01"), ("u000", None)]
    found = recommend_products(Shop(spark, known, [(p, True) for p in products] + [("gone", False), ("p01", True)]), wanted=8).collect()
    lists = {}
    for row in found:
        lists.setdefault(row.user_uuid, []).append(row.product_code)
    bought = {user: {p for u, p in known if u == user} for user in wants}
    counts = {p: sum(p in own for own in bought.values()) for p in products}
    best = {user: [p for p in sorted(products, key=lambda p: -counts[p]) if p not in own][:8] for user, own in bought.items()}
    assert set(lists) == set(wants) | {"old"} and all(len(own) == len(set(own)) == 8 for own in lists.values())
    assert all(not set(lists[user]) & own for user, own in bought.items()) and "gone" not in lists["old"]
    hits = lambda given: sum(held_out[user] in given[user] for user in wants)
    assert hits(lists) > 1.5 * hits(best)


def test_nobody_and_everything_bought(spark):
    assert recommend_products(Shop(spark, [], [("p", True)])).count() == 0
    assert recommend_products(Shop(spark, [("u", "p"), ("u", "q"), ("v", "q")], [("p", True), ("q", True)])).select("user_uuid", "product_code").collect() == [("v", "p")]
