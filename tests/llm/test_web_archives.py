"""WARC archives: every page comes back, copies as revisits; damage is noticed.  Pages are made up for the test."""

import gzip
import hashlib
import io
from base64 import b32encode

import pytest

from starmart.llm.web_archives import _members, read_archives, read_record, write_archives

HTML = [None, "", "<p>é 梦 \U0001f600</p>", "same", "x" * 3_000_000, "a\r\n\r\nb", "same", "same", "other"]


def archived(spark, tmp_path, rows, schema="page_id int, url string, html string, body int, digest string, key int"):
    pages = spark.createDataFrame([(*row, 1, "d", 2) for row in rows], schema)
    return write_archives(pages, "page_id", "url", "html", str(tmp_path / "warc"))


def test_round_trip_with_revisits(spark, tmp_path):
    rows = [(k, None if k == 2 else f"http://a.example/é {k}\r\nx", html) for k, html in enumerate(HTML)]
    rows += [(8, "again", "other"), (None, "no id", "same")]
    archives = archived(spark, tmp_path, rows)
    records = read_archives(archives, payloads=True).collect()
    assert len(records) == len(rows) == sum(r.records for r in archives.collect()) and all(r.verified for r in records)
    refers = {0: "1", 3: "7", 6: "7"}
    for record in records:
        key = None if record.record_key is None else int(record.record_key)
        body = ("same" if key is None else HTML[key] or "").encode()
        assert (record.payload_bytes, record.payload_digest) == (len(body), b32encode(hashlib.sha1(body).digest()).decode())
        assert (record.refers_to, record.record_type) == (refers.get(key), "revisit" if key in refers else "response")
        assert record.payload == (b"" if key in refers else body)


def test_each_record_is_a_gzip_member_of_its_own(spark, tmp_path):
    name = archived(spark, tmp_path, [(k, "u", f"page {k}") for k in range(3)]).orderBy("archive").first().archive
    data = open(name, "rb").read()
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == data.count(b"\x1f\x8b\x08") == len([list(m) for m in _members(io.BytesIO(data))])


def test_damaged_records_are_noticed(spark, tmp_path):
    name = archived(spark, tmp_path, [(1, "u", "payload")]).first().archive
    plain = gzip.decompress(open(name, "rb").read())
    assert read_record(iter([plain]))[-1] is True
    assert read_record(iter([plain.replace(b"payload\r\n", b"paYload\r\n")]))[-1] is False
    for broken in (plain[:-4], plain + b"x", plain.replace(b"payload\r\n", b"payloads\r\n"), plain[:40], b"HTTP" + plain):
        with pytest.raises(ValueError):
            read_record(iter([broken]))
    with pytest.raises(ValueError, match="ends within a record"):
        [list(m) for m in _members(io.BytesIO(gzip.compress(plain)[:-9]))]


def test_no_pages_give_no_records(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    assert read_archives(write_archives(pages, "page_id", "url", "html", str(tmp_path / "none"))).count() == 0
