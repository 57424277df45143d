"""Streaming loads survive restarts: no file lost, no batch applied twice."""

import os

from starmart.plans.cleaning import SALE_TIME_COLUMNS
from starmart.streaming import ingest

SCHEMA = (
    "source_file string, row_key string, timestamp string, month string, year string, day string, "
    "time_period string, date_uuid string"
)
U1 = "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"
U2 = "b0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"
U3 = "c0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"


def land(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def run(spark, landing, out, checkpoint):
    source = ingest.landing_stream(spark, landing, "date_details")
    query = ingest.stream_sale_times(spark, source, out, checkpoint)
    query.awaitTermination()
    assert query.exception() is None


def published(spark, out):
    return sorted(tuple(r) for r in ingest.read_batched(spark, f"{out}/dim_date_times").select(*SALE_TIME_COLUMNS).collect())


def test_restart_and_replay_keep_each_sale_once(spark, tmp_path):
    landing, out, checkpoint = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, landing, [("f1", "0", "10:00:00", "1", "2020", "2", "Morning", U1)])
    land(spark, landing, [("f2", "0", "11:00:00", "1", "2020", "3", "Morning", U2), ("f2", "1", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL")])
    run(spark, landing, out, checkpoint)
    assert len(published(spark, out)) == 2

    # A later file redelivers the first sale (zero-padded) and brings a late, older sale.
    land(spark, landing, [("f3", "0", "10:00:00", "01", "2020", "02", "Morning", U1.upper()), ("f3", "1", "09:00:00", "1", "2019", "1", "Morning", U3)])
    run(spark, landing, out, checkpoint)
    after = published(spark, out)
    assert len(after) == 3 and {r[5] for r in after} == {U1, U2, U3}

    # Simulate a stop after the last batch wrote its output but before it committed.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run(spark, landing, out, checkpoint)
    assert published(spark, out) == after

    rejected = spark.read.parquet(f"{out}/rejected/dim_date_times").count()
    assert rejected == 1
