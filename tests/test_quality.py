"""Key checks, column profiles and categorical levels on small built inputs."""

from starmart.operators.quality import (
    column_levels,
    key_violations_across,
    missing_references_across,
    profile_columns,
)


def test_primary_key_violations(spark):
    dim = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    other = spark.createDataFrame([("x",), ("y",)], "k string")
    got = sorted(
        (tuple(r) for r in key_violations_across([("d", dim, "k"), ("e", other, "k")]).collect()),
        key=lambda r: (r[0], r[1] is None, r[1]),
    )
    assert got == [("d", "a", 2), ("d", None, 1)]


def test_foreign_key_violations(spark):
    fact = spark.createDataFrame([("a", "p"), ("z", "p"), (None, "q"), ("z", "q")], "k string, p string")
    dim_k = spark.createDataFrame([("a",), ("b",)], "k string")
    dim_p = spark.createDataFrame([("p",)], "p string")
    got = sorted(tuple(r) for r in missing_references_across(fact, [("k", dim_k, "k"), ("p", dim_p, "p")]).collect())
    assert got == [("k", "z", 2), ("p", "q", 2)]


def test_profile_counts_text_null_as_value(spark):
    df = spark.createDataFrame([("NULL", 1), ("", None), (None, 3)], "s string, n bigint")
    got = {r.column_name: (r.data_type, r.non_null, r.rows) for r in profile_columns(df, "t").collect()}
    assert got == {"s": ("string", 2, 3), "n": ("bigint", 2, 3)}


def test_levels_with_null_and_booleans(spark):
    df = spark.createDataFrame([("a", True), ("a", False), (None, True)], "c string, b boolean")
    got = sorted((r.column_name, r.value or "", r.rows) for r in column_levels(df, "t", ["c", "b"]).collect())
    assert got == [("b", "false", 1), ("b", "true", 2), ("c", "", 1), ("c", "a", 2)]
