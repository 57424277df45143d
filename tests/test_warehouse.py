"""Publishing the star: reruns replace tables, the sink refuses to overwrite,
and the report reads the published tables."""

import pytest

from starmart.plans import warehouse
from starmart.plans.star import RawStar
from starmart.sources.sinks import TableExists, write_new_table
from starmart.sources.versions import publish_tables, read_table


def test_publish_replaces_on_rerun(spark, tmp_path):
    root = str(tmp_path / "wh")
    publish_tables({"t": spark.range(5)}, root)
    publish_tables({"t": spark.range(3)}, root)
    assert read_table(spark, root, "t").count() == 3


def test_new_table_refuses_existing_target(spark, tmp_path):
    path = str(tmp_path / "dim_users")
    assert write_new_table(spark.range(4), path) == 4
    with pytest.raises(TableExists):
        write_new_table(spark.range(9), path)
    assert spark.read.parquet(path).count() == 4


def test_load_and_report_over_published_star(spark, data_dir, tmp_path):
    root = str(tmp_path / "star")
    raw = RawStar(spark, f"{data_dir}/sf0.001")
    first = {r.table_name: tuple(r) for r in warehouse.load_warehouse(spark, raw, root).collect()}
    again = {r.table_name: tuple(r) for r in warehouse.load_warehouse(spark, raw, root).collect()}
    assert first == again
    for name, rows_in, rows_out, rejected in first.values():
        assert rows_in == rows_out + rejected
        assert read_table(spark, root, name).count() == rows_out
    assert first["orders_table"][2] == raw.raw("orders_table").count()
    report = {r.question: r.result_rows for r in warehouse.business_questions_report(spark, root).collect()}
    assert len(report) == 9 and report["top_sales_months"] == 6
    assert read_table(spark, root, "answers/top_sales_months").count() == 6


def test_publish_once_keeps_the_first_complete_version(spark, tmp_path):
    from starmart.sources.sinks import publish_once

    target, staging = str(tmp_path / "t" / "batch_id=0"), str(tmp_path / "t" / "_staging")
    assert publish_once(spark.range(3), target, staging) is True
    assert publish_once(spark.range(7), target, staging) is False
    assert spark.read.parquet(target).count() == 3
