"""Physical plans: native expressions only, and pruned scans of the fact."""

import contextlib
import io
import re

import pytest

from starmart import jobs

NATIVE = [
    "load_users", "load_card_details", "load_store_details", "load_products", "load_orders", "load_sale_times",
    "stores_by_country", "top_store_localities", "top_sales_months", "sales_by_channel", "store_type_share",
    "top_sales_year_months", "staff_by_country", "country_store_type_sales", "sales_pace_by_year",
    "conform_star", "revenue_by_country_month", "top_stores_per_month", "wide_sales_table", "daily_sales",
]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", NATIVE)
def test_no_python_evaluation(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", text)


def test_fact_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.top_sales_months(spark, f"{data_dir}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    fact = [s for s in schemas if "product_quantity" in s]
    assert fact, text
    for dropped in ("level_0", "first_name", "last_name", "col_1", "card_number"):
        assert dropped not in fact[0]
