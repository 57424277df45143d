"""Loads publish what they clean, and odd inputs neither lose nor invent data."""

import pytest

from starmart import jobs
from starmart.operators.ordering import previous_in_order
from starmart.plans.business import store_type_share
from starmart.plans.star import CLEANERS, RawStar, Star
from starmart.session import warehouse_root
from starmart.sources.files import read_document_tables
from starmart.sources.sinks import TableExists
from starmart.sources.versions import publish_tables, read_table
from starmart.streaming.merge import merge_sale_times


def test_loader_publishes_table_and_rejects_and_a_rerun_replaces_them(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for _ in range(2):
        users = jobs.load_users(spark, folder).count()
    root = warehouse_root(spark)
    rejected = read_table(spark, root, "rejected/dim_users")
    source = RawStar(spark, folder).raw(CLEANERS["dim_users"][0])
    assert read_table(spark, root, "dim_users").count() == users
    assert users + rejected.count() == source.count() and rejected.count() > 0


def test_second_sink_to_a_target_fails_and_changes_nothing(spark, data_dir, tmp_path):
    target = str(tmp_path / "sink")
    rows = jobs.sink_table(spark, f"{data_dir}/sf0.001", target).first().rows_written
    with pytest.raises(TableExists):
        jobs.sink_table(spark, f"{data_dir}/sf0.001", target)
    assert spark.read.parquet(f"{target}/dim_users").count() == rows


def test_merge_into_the_loaded_dimension(spark, data_dir, tmp_path):
    raw = RawStar(spark, f"{data_dir}/sf0.001")
    root = str(tmp_path / "wh")
    publish_tables({"dim_date_times": raw.sale_times}, root)
    table = merge_sale_times(spark, raw.raw("date_details"), root)
    once = sorted(map(tuple, table.collect()))
    assert table.columns == raw.sale_times.columns
    again = merge_sale_times(spark, raw.raw("date_details"), root)
    assert sorted(map(tuple, again.collect())) == once


def test_share_counts_each_order_row_once_although_a_product_is_listed_twice(spark):
    tables = {
        "orders_table": spark.createDataFrame([("s1", "p1", 1), ("s2", "p2", 1)], "store_code string, product_code string, product_quantity bigint"),
        "dim_products": spark.createDataFrame([("p1", 2), ("p2", 3), ("p2", 3)], "product_code string, product_price int").selectExpr("product_code", "cast(product_price as decimal(10,2)) product_price"),
        "dim_store_details": spark.createDataFrame([("s1", "Local"), ("s2", "Outlet")], "store_code string, store_type string"),
    }

    class Small(Star):
        def table(self, name):
            return tables[name]

    shares = {row[1]: int(row[2]) for row in store_type_share(Small()).collect()}
    assert shares["Local"] == 50


def test_previous_value_is_exact_for_large_numbers(spark):
    values = [2**60 + k for k in range(5)]
    rows = previous_in_order(spark.createDataFrame([(v,) for v in values], "v bigint"), "v", []).collect()
    assert sorted((r.v, r.previous_value) for r in rows if r.previous_value) == list(zip(values[1:], values))


def test_document_row_with_too_many_cells_fails(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1\t2\t3\n")
    with pytest.raises(Exception, match="3 cells, 2 expected"):
        read_document_tables(spark, str(tmp_path), cells=["x", "y"]).collect()
