"""Connectors on small inputs written by the tests themselves."""

import json

import pytest

from starmart.sources.files import read_catalogue_csv, read_column_keyed_json, read_document_tables
from starmart.sources.rest import read_store_service


def test_catalogue_csv_blank_header_quotes_and_null_tokens(spark, tmp_path):
    path = tmp_path / "cat"
    path.mkdir()
    # A made-up catalogue export: blank first header, a quoted comma and quotes, null tokens.
    (path / "part-0.csv").write_text(
        ',product_name,product_price,weight,category,EAN,date_added,uuid,removed,product_code\n'
        '1,"Mug, ""Large""",£1.00,1kg,home,123,2020-01-01,u,Removed,P-1\n'
        '2,N/A,,NaN,NULL,nan,NA,null,Still_available,P-2\n',
        encoding="utf-8",
    )
    rows = {r.unnamed_0: r for r in read_catalogue_csv(spark, str(path)).collect()}
    assert rows[1].product_name == 'Mug, "Large"' and rows[1].product_price == "£1.00"
    assert all(rows[2][c] is None for c in ["product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid"])


def test_catalogue_csv_missing_path_fails(spark, tmp_path):
    with pytest.raises(Exception):
        read_catalogue_csv(spark, str(tmp_path / "absent")).count()


def test_column_keyed_json_rows(spark, tmp_path):
    (tmp_path / "b").mkdir()
    (tmp_path / "a.json").write_text(json.dumps({"year": {"0": "2020", "1": "2021"}, "month": {"0": "1", "1": None}}))
    (tmp_path / "b" / "c.json").write_text(json.dumps({"year": {"0": "1999"}, "month": {"5": "12"}}))
    rows = sorted(tuple(r) for r in read_column_keyed_json(spark, str(tmp_path), ["year", "month"]).collect())
    assert rows == [
        ("a.json", "0", "2020", "1"), ("a.json", "1", "2021", None),
        ("b/c.json", "0", "1999", None), ("b/c.json", "5", None, "12"),
    ]


def test_column_keyed_json_odd_files(spark, tmp_path):
    # Made-up exports: columns in different key order, repeated keys, a column that is missing, null or not asked for, broken text.
    texts = {
        "order": '{"year": {"1": "2021", "0": "2020"}, "month": {"0": "1", "1": "2"}}',
        "repeated": '{"year": {"0": "first", "0": "second"}, "month": {"0": "1"}}',
        "missing": '{"year": {"0": "2020"}, "day": {"7": "3"}}',
        "null": '{"year": {"0": "2020"}, "month": null}',
        "empty": "{}",
        "broken": '{"year": {"0": ',
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.json").write_text(text)
    read = read_column_keyed_json(spark, str(tmp_path), ["year", "month"])
    assert sorted(map(tuple, read.collect()), key=str) == [
        ("missing.json", "0", "2020", None), ("missing.json", "7", None, None),
        ("order.json", "0", "2020", "1"), ("order.json", "1", "2021", "2"),
        ("repeated.json", "0", "first", "1"),
    ]
    # Whole columns are matched to the row keys; a search for each key would take a file's rows squared.
    assert read._jdf.queryExecution().executedPlan().toString().count("map_zip_with") == 2


def test_document_tables_every_page(spark, tmp_path):
    header = "card_number\texpiry_date\tcard_provider\tdate_payment_confirmed\n"
    (tmp_path / "d1.pdf").write_text(header + "1\t09/26\tVisa\t2020-01-01\n\f" + header + "2\t\tVisa\t2020-01-02\n")
    (tmp_path / "d2.pdf").write_text(header + "3\t01/30\tJCB\t2021-01-01\n")
    rows = sorted(tuple(r) for r in read_document_tables(spark, str(tmp_path)).collect())
    assert len(rows) == 6  # three repeated headers and three cards
    assert ("d1.pdf", 2, 1, "2", None, "Visa", "2020-01-02") in rows


def test_document_extractor_failure_fails_job(spark, tmp_path):
    (tmp_path / "bad.pdf").write_bytes(b"\xff\xfe")

    def broken(path, content):
        raise ValueError("unreadable document")

    with pytest.raises(Exception):
        read_document_tables(spark, str(tmp_path), extractor=broken).collect()


def test_store_service_reads_every_number_once(spark, tmp_path):
    (tmp_path / "records").mkdir()
    (tmp_path / "count.json").write_text(json.dumps({"number_stores": 5}))
    for i in range(5):
        (tmp_path / "records" / f"{i}.json").write_text(json.dumps({"store_code": f"S-{i}", "lat": None, "staff_numbers": i}))
    options = {
        "count_url": f"file://{tmp_path}/count.json",
        "record_url": f"file://{tmp_path}/records/{{index}}.json",
        # A made-up access key: the test service is a folder of files.
        "api_key": "made-up-key-for-the-test",
        "partitions": "3",
    }
    rows = sorted((r["index"], r["store_code"], r["staff_numbers"], r["lat"]) for r in read_store_service(spark, options).collect())
    assert rows == [(i, f"S-{i}", str(i), None) for i in range(5)]


def test_store_service_fails_on_missing_record(spark, tmp_path):
    (tmp_path / "count.json").write_text(json.dumps({"number_stores": 2}))
    options = {
        "count_url": f"file://{tmp_path}/count.json",
        "record_url": f"file://{tmp_path}/missing/{{index}}.json",
        "retries": "1",
    }
    with pytest.raises(Exception):
        read_store_service(spark, options).collect()
