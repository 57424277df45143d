"""Expected purchases: better than the mean, never learned from the predicted year; customers are made up for the test."""

import random

from starmart.plans.customers import predict_customer_purchases
from starmart.plans.star import Star


class Purchases(Star):
    def __init__(self, spark, bought):
        times = [(f"{k}", str(year)) for k, (_, year) in enumerate(bought)]
        self.tables = {
            "orders_table": spark.createDataFrame([(user, f"{k}") for k, (user, _) in enumerate(bought)] * 2, "user_uuid string, date_uuid string"),
            "dim_date_times": spark.createDataFrame(times, "date_uuid string, year string"),
        }

    def table(self, name):
        return self.tables[name]


def test_beats_the_mean_without_looking_ahead(spark):
    pick = random.Random(5)
    habits = {f"u{k}": pick.choice([0.2, 1, 2, 8]) for k in range(600)}
    bought = [(user, year) for user, rate in habits.items() for year in range(2015, 2021) for _ in range(int(pick.expovariate(1) * 0.3 + rate + pick.random()))]
    rows = predict_customer_purchases(Purchases(spark, bought + [(None, 2020)])).collect()
    assert {r.user_uuid for r in rows} == {user for user, year in bought if year < 2020}
    for r in rows[:50]:
        assert r.actual_purchases == bought.count((r.user_uuid, 2020)) and r.past_purchases == sum(bought.count((r.user_uuid, y)) for y in range(2015, 2020))
    mean = sum(r.actual_purchases for r in rows) / len(rows)
    error = sum((r.expected_purchases - r.actual_purchases) ** 2 for r in rows)
    assert error < 0.8 * sum((mean - r.actual_purchases) ** 2 for r in rows) and min(r.expected_purchases for r in rows) >= 0
    # Other purchases in the predicted year change nothing.
    other = predict_customer_purchases(Purchases(spark, [b for b in bought if b[1] < 2020] + [("u1", 2020)])).collect()
    for a, b in zip(sorted(rows), sorted(other)):
        assert a.user_uuid == b.user_uuid and abs(a.expected_purchases - b.expected_purchases) < 1e-6


def test_short_records(spark):
    assert [tuple(r) for r in predict_customer_purchases(Purchases(spark, [("a", 2019), ("a", 2019), ("b", 2020)])).collect()] == [("a", 2, 0, 2.0)]
    assert predict_customer_purchases(Purchases(spark, [(None, 2019)])).count() == 0
