"""Every job runs on the odd sample (nulls, repeated rows and keys) and
returns no NaN where a clean table holds numbers."""

import math

import pytest

from starmart.__main__ import available_jobs

JOBS = sorted(available_jobs())


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, data_dir, name):
    df = available_jobs()[name](spark, f"{data_dir}/odd")
    rows = df.collect()
    if rows:
        assert list(rows[0].asDict()) == df.schema.names
    for row in rows:
        for value in row:
            assert not (isinstance(value, float) and math.isnan(value)), (name, row)
