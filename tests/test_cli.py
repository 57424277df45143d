"""The command line lists the jobs and writes a job's result as a new table."""

import pytest

from starmart.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(available_jobs())
    assert {"load_warehouse", "top_sales_months", "frequent_product_pairs"} <= listed


def test_writes_result_and_refuses_to_overwrite(spark, data_dir, tmp_path, capsys):
    out = str(tmp_path / "staff")
    assert main(["staff_by_country", "--source", f"{data_dir}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["staff_by_country", "--source", f"{data_dir}/sf0.001", "--output", out])


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        main(["no_such_job", "--source", "x"])
