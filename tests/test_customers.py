"""Customer jobs on small rows worked out by hand.  Names and numbers are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.functions.phones import international_number, phone_extension
from starmart.operators.components import connected_components
from starmart.operators.ordering import values_at_ranks
from starmart.plans.customers import customer_retention, unify_customers
from starmart.plans.star import Star

PHONES = [
    ("+44(0)1632 960001", "GB", "+441632960001", None), ("(01632) 960001", "GB", "+441632960001", None), ("001-555-010-5823x823", "US", "+15550105823", "823"),
    ("0049 (0)30 (0)1", "DE", "+493001", None), ("030.1-2", "DE", "+493012", None), ("0", "GB", None, None), ("+", "GB", None, None), ("x12", "GB", None, "12"),
    ("123 ext", "GB", None, None), ("1+2", "GB", None, None), ("123", "FR", None, None), ("+33 123", "FR", "+33123", None), ("123", None, None, None),
    ("+1234567890123456", "US", None, None), ("+123456789012345", "US", "+123456789012345", None), ("123\n", "GB", None, None), (None, "GB", None, None), ("", "GB", None, None), ("12X3x4", "GB", None, "4"),
]


def test_phone_numbers(spark):
    rows = spark.createDataFrame([p[:2] for p in PHONES], "phone string, code string")
    found = rows.select(international_number(F.col("phone"), F.col("code")), phone_extension(F.col("phone"))).collect()
    assert [tuple(r) for r in found] == [p[2:] for p in PHONES]


class Tables(Star):
    def __init__(self, **tables):
        self.tables = tables

    def table(self, name):
        return self.tables[name]


def test_components_equal_union_find(spark):
    pick = random.Random(2)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 160)] + [(pick.randrange(200, 300), pick.randrange(200, 300)) for _ in range(70)]
    links += [(None, 1), (2, None), (400, 400), (1, 0)]
    root = list(range(401))
    for _ in links:
        for a, b in links:
            if a is not None and b is not None:
                root[a] = root[b] = min(root[a], root[b])
    linked = {n for a, b in links if a is not None and b is not None and a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(links, "x int, y int"), "x", "y").collect()
    assert sorted(map(tuple, found)) == sorted((n, root[n]) for n in linked)


def test_people_with_several_ids(spark):
    people = [
        ("u5", " a@x ", "ann", "lee", "1990-01-01"), ("u4", "a@x", "bob", "ray", None), ("u3", "b@x", "ann", "lee ", "1990-01-01"), ("u3", "c@x", None, None, None),
        ("u2", "c@x", "", "", "1990-01-01"), ("u9", " ", "", "", "1990-01-01"), ("u8", None, None, "lee", "1990-01-01"), (None, "a@x", "cy", "b", None), ("u7", "A@x", "bob", "ray", None), ("u2", "c@x", "", "", None),
    ]
    users = spark.createDataFrame(people, "user_uuid string, email_address string, first_name string, last_name string, date_of_birth string").withColumn("date_of_birth", F.to_date("date_of_birth"))
    found = unify_customers(Tables(dim_users=users)).collect()
    assert sorted(map(tuple, found)) == [(u, "u2", 4) for u in ("u2", "u3", "u4", "u5")]


def test_retention_counts_each_customer_once_a_year(spark):
    orders = spark.createDataFrame([("a", "d1"), ("a", "d1"), ("a", "d2"), ("a", "d4"), ("b", "d1"), ("c", "d3"), (None, "d1"), ("e", "gone")], "user_uuid string, date_uuid string")
    times = spark.createDataFrame([("d1", "2001"), ("d2", "2001"), ("d3", "2002"), ("d4", "2004"), ("d4", "2004")], "date_uuid string, year string")
    found = customer_retention(Tables(orders_table=orders, dim_date_times=times)).collect()
    assert sorted(map(tuple, found)) == [(2001, 2001, 2, 2, 1.0), (2001, 2004, 2, 1, 0.5), (2002, 2002, 1, 1, 1.0)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_values_at_ranks(spark, partitions):
    values = sorted(random.Random(1).choices(range(40), k=300))
    rows = spark.createDataFrame([(v,) for v in values + [None]], "v int")
    ranks = [1, 2, 60, 120, 299, 300, 301]
    assert values_at_ranks(rows, "v", ranks, partitions) == [values[r - 1] if r <= 300 else None for r in ranks]
    assert values_at_ranks(rows.limit(0), "v", [1], partitions) == [None]
