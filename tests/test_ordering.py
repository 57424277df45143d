"""Global-order operators against brute force, over several partitionings."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.operators.ordering import dense_index, previous_in_order


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_index_matches_sorted_positions(spark, partitions):
    rnd = random.Random(7)
    keys = rnd.sample(range(-1000, 1000), 300)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k bigint, v string").repartition(5)
    out = dense_index(df, [F.col("k")], partitions=partitions).collect()
    expected = {k: i for i, k in enumerate(sorted(keys))}
    assert {r.k: r.row_index for r in out} == expected


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_previous_in_order_matches_brute_force(spark, partitions):
    rnd = random.Random(11)
    # A heavy repeated value and some ties exercise partition edges.
    values = [rnd.randint(0, 50) for _ in range(200)] + [25] * 80
    data = [(v, f"id{i:04d}") for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "t bigint, id string").repartition(6)
    out = previous_in_order(df, "t", ["id"], "prev", partitions=partitions).collect()
    ordered = sorted(data)
    expected = {ident: (ordered[i - 1][0] if i else None) for i, (_, ident) in enumerate(ordered)}
    assert {r.id: r.prev for r in out} == expected


def test_previous_in_order_empty_and_single(spark):
    df = spark.createDataFrame([(5, "a")], "t bigint, id string")
    assert [tuple(r) for r in previous_in_order(df, "t", ["id"], "prev", partitions=3).collect()] == [(5, "a", None)]
    empty = spark.createDataFrame([], "t bigint, id string")
    assert previous_in_order(empty, "t", ["id"], "prev").count() == 0


def test_previous_in_order_many_rows_many_partitions(spark):
    rnd = random.Random(23)
    data = [(rnd.randrange(0, 10**9), f"u{i:06d}") for i in range(20000)]
    # Input from a de-duplication: its row order may differ each time it is computed.
    df = spark.createDataFrame(data + data[:500], "t bigint, id string").repartition(7).dropDuplicates(["t", "id"])
    out = previous_in_order(df, "t", ["id"], "prev", partitions=8).collect()
    ordered = sorted(data)
    expected = {ident: (ordered[i - 1][0] if i else None) for i, (_, ident) in enumerate(ordered)}
    assert {r.id: r.prev for r in out} == expected


def test_dense_index_many_rows_many_partitions(spark):
    rnd = random.Random(29)
    keys = rnd.sample(range(10**9), 20000)
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(7)
    out = dense_index(df, [F.col("k")], partitions=8).collect()
    expected = {k: i for i, k in enumerate(sorted(keys))}
    assert {r.k: r.row_index for r in out} == expected
