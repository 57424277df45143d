"""The enforced star breaks no key; what is left out is in quarantine with its reason."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import keys
from starmart.plans.keys import enforce_star_keys
from starmart.plans.star import CLEANERS, PublishedStar, RawStar, Star
from starmart.plans.warehouse import conform_star


def test_enforced_star_conforms_and_loses_no_row(spark, data_dir, tmp_path, monkeypatch):
    raw, root = RawStar(spark, f"{data_dir}/odd"), str(tmp_path / "wh")
    counts = {r.table_name: tuple(r)[1:] for r in enforce_star_keys(spark, raw, root).collect()}
    star = PublishedStar(spark, root)
    assert all(r.violating_values == r.violating_rows == 0 for r in conform_star(star).collect())
    for name in CLEANERS:
        kept, left_out = star.table(name), star.table(f"quarantined/{name}").drop(keys.BROKEN)
        both = kept.unionByName(left_out)
        assert both.exceptAll(raw.table(name)).count() == 0 == raw.table(name).exceptAll(both).count(), name
        assert counts[name] == (both.count(), kept.count(), left_out.count())
    # A star that does not hold up is never published, and the old one stays.
    monkeypatch.setattr(keys, "conform_star", lambda _: conform_star(raw))
    with pytest.raises(keys.ConstraintsBroken):
        enforce_star_keys(spark, raw, root)
    assert PublishedStar(spark, root).version == star.version


def test_each_broken_constraint_is_named(spark, tmp_path):
    tables = {
        "dim_users": spark.createDataFrame([("u1", "a"), ("u1", "b"), ("u1", "b"), (None, "c"), ("u2", "d")], "user_uuid string, first_name string"),
        "dim_card_details": spark.createDataFrame([("1",)], "card_number string"),
        "dim_store_details": spark.createDataFrame([("s",)], "store_code string"),
        "dim_products": spark.createDataFrame([], "product_code string"),
        "dim_date_times": spark.createDataFrame([("d",)], "date_uuid string"),
        "orders_table": spark.createDataFrame(
            [("u1", "1", "s", None, "d"), ("u1", "1", "s", None, "d"), ("u9", "9", "s", "p", "d"), (None, None, None, None, None)],
            "user_uuid string, card_number string, store_code string, product_code string, date_uuid string",
        ),
    }

    class Small(Star):
        def table(self, name):
            return tables[name]

    enforce_star_keys(spark, Small(), str(tmp_path))
    star = PublishedStar(spark, str(tmp_path))
    assert star.orders.count() == 3 and sorted(r.user_uuid for r in star.users.collect()) == ["u1", "u2"]
    broken = [tuple(r.broken_constraints) for r in star.table("quarantined/dim_users").collect()]
    assert sorted(broken) == [("dim_users.user_uuid not null",), ("dim_users.user_uuid unique",), ("dim_users.user_uuid unique",)]
    (fact,) = star.table("quarantined/orders_table").collect()
    assert sorted(fact.broken_constraints) == [
        "orders_table.card_number references dim_card_details", "orders_table.product_code references dim_products", "orders_table.user_uuid references dim_users",
    ]


def test_rows_are_cleaned_once(spark, tmp_path):
    cleaned = spark.sparkContext.accumulator(0)

    def clean(key):
        cleaned.add(1)
        return key

    keys_of = {"dim_users": "user_uuid", "dim_card_details": "card_number", "dim_store_details": "store_code", "dim_products": "product_code", "dim_date_times": "date_uuid"}

    class Counted(Star):
        def table(self, name):
            columns = [keys_of[name]] if name in keys_of else list(keys_of.values())
            rows = spark.createDataFrame([["a"] * len(columns), ["a"] * len(columns), [None] * len(columns)], ", ".join(f"{x} string" for x in columns))
            return rows.withColumn(columns[0], F.udf(clean, "string")(columns[0]))

    counts = {r.table_name: tuple(r)[1:] for r in enforce_star_keys(spark, Counted(), str(tmp_path)).collect()}
    assert counts == dict.fromkeys(keys_of, (3, 1, 2)) | {"orders_table": (3, 3, 0)}
    assert cleaned.value == 3 * len(CLEANERS)
