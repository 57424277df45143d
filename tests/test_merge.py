"""Merging sale-time deliveries by date_uuid: the last delivery wins, a
re-merge changes nothing, rejected rows change nothing."""

from starmart.streaming.merge import merge_sale_times

SCHEMA = (
    "source_file string, row_key string, timestamp string, month string, year string, day string, "
    "time_period string, date_uuid string"
)
U1 = "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"
U2 = "b0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def merged(table):
    return sorted(tuple(r) for r in table.collect())


def test_last_delivery_wins_and_remerge_is_stable(spark, tmp_path):
    root = str(tmp_path / "wh")
    first = rows(spark, [
        ("f1", "0", "10:00:00", "1", "2020", "2", "Morning", U1),
        ("f1", "1", "11:00:00", "1", "2020", "3", "Morning", U2),
    ])
    second = rows(spark, [
        ("f2", "2", "10:00:05", "1", "2020", "2", "Morning", U1.upper()),  # corrected second, later file
        ("f2", "10", "10:00:07", "1", "2020", "2", "Morning", U1),         # row key 10 sorts after 2 as a number
        ("f2", "3", "NULL", "NULL", "NULL", "NULL", "NULL", U2),           # rejected: changes nothing
    ])
    merge_sale_times(spark, first, root)
    once = merged(merge_sale_times(spark, second, root))
    assert once == [
        ("10:00:07", "1", "2020", "2", "Morning", U1),
        ("11:00:00", "1", "2020", "3", "Morning", U2),
    ]
    merge_sale_times(spark, second, root)
    assert merged(merge_sale_times(spark, first, root)) == once


def test_sales_without_an_id_keep_their_last_delivery(spark, tmp_path):
    root = str(tmp_path / "wh")
    files = [rows(spark, [(f"f{k}", "0", f"1{k}:00:00", "1", "2020", "2", "Morning", None)]) for k in range(3)]
    merge_sale_times(spark, files[2], root)
    merge_sale_times(spark, files[0], root)
    assert merged(merge_sale_times(spark, files[1], root)) == [("12:00:00", "1", "2020", "2", "Morning", None)]
