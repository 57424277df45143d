"""Answers do not depend on how many shuffle partitions a session uses."""

import pytest

from starmart import jobs

QUERIES = ["top_sales_months", "revenue_by_store", "sales_pace_by_year", "previous_sale_gaps", "dense_row_index",
           "frequent_product_pairs", "conform_star", "monthly_revenue_running_total"]


def collect(spark, name, folder):
    return sorted(tuple(r) for r in getattr(jobs, name)(spark, folder).collect())


@pytest.mark.parametrize("name", QUERIES)
def test_same_answer_for_any_partition_count(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        answers = []
        for n in ("1", "5", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            answers.append(collect(spark, name, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert answers[0] == answers[1] == answers[2]
