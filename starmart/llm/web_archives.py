"""Write web pages to WARC archives and read such archives record by record.

Every record is a gzip member of its own, as the format asks for, so a reader can
start at any record.  A page whose payload another page has too becomes a revisit
record, which names that page instead of repeating the payload.

Archives go to a folder that all machines share, through the file systems pyarrow
knows (local or mounted folders, HDFS, S3, Google Cloud Storage).
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.executors import map_batches
from starmart.llm.staging import small_or_plain, staged

#: A task starts a new archive once the current one has this size, which is customary for WARC files.
ARCHIVE_BYTES = 1 << 30
#: Bytes read, inflated or deflated at once.
PIECE = 1 << 18

_KEY = "urn:x-page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "record_key string, record_type string, refers_to string, url string, payload_bytes bigint, payload_digest string, verified boolean"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def _digest(sha1) -> str:
    return b32encode(sha1.digest()).decode()


def _record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> Iterator[bytes]:
    """The parts of one record before compression; a revisit keeps the HTTP header, which tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = b"" if refers_to else payload
    block = hashlib.sha1(http)
    block.update(body)
    name = lambda k: f"<{_KEY}{quote(k, safe='')}>"
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>" if key is None else name(key),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Refers-To": name(refers_to) if refers_to else None,
        "WARC-Profile": _PROFILE if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{_digest(hashlib.sha1(payload))}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + len(body),
    }
    yield "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), "\r\n"]).encode() + http
    for at in range(0, len(body), PIECE):
        yield body[at : at + PIECE]
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, key: str, url: str, payload: str, folder: str) -> DataFrame:
    """Write one record per row to new archives under ``folder``; returns ``archive``, ``records`` and ``bytes``.

    Of the rows with equal payloads that with the largest key is a response record,
    the others are revisits to it; rows that repeat its key too, and rows without a
    key, are responses.  A null payload counts as an empty one.  An archive left by a
    task that was lost is not in the result.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("body"), F.sha1(body).alias("digest"))
    digests = staged(rows.select("key", "digest"), "payload-digests")
    copied = digests.groupBy("digest").agg(F.count("*").alias("copies"), F.max("key").alias("first")).where("copies > 1").select("digest", "first")
    rows = rows.join(small_or_plain(staged(copied, "copied-payloads")), "digest", "left")
    rows = rows.select(F.col("key").cast("string"), "url", "body", F.when(F.col("key") < F.col("first"), F.col("first").cast("string")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, top = _located(folder)
        store.create_dir(top, recursive=True)
        out, records, size = None, 0, 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name = f"{top}/{uuid.uuid4().hex}.warc.gz"
                    out, records, size = store.open_output_stream(name, compression=None), 0, 0
                deflater = zlib.compressobj(wbits=31)
                for part in _record(*row, date):
                    size += out.write(deflater.compress(part))
                size += out.write(deflater.flush())
                records += 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"archive": [name], "records": [records], "bytes": [size]})
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [records], "bytes": [size]})

    listed = staged(map_batches(rows, write, "archive string, records bigint, bytes bigint"), "archives")
    scheme = "" if folder.startswith(("/", "file:")) else re.match(r"[^:]+://", folder)[0]
    return listed.withColumn("archive", F.concat(F.lit(scheme), "archive"))


def _members(stream) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of each gzip member; use up one member before asking for the next."""
    data = stream.read(PIECE)

    def pieces(inflater):
        nonlocal data
        while not inflater.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            piece = inflater.decompress(data, PIECE)
            data = inflater.unconsumed_tail or inflater.unused_data or stream.read(PIECE)
            yield piece

    while data:
        yield pieces(zlib.decompressobj(wbits=31))


def _until_blank_line(pieces: Iterator[bytes], data: bytes) -> tuple[bytes, bytes]:
    """What comes up to the first blank line, that line included, and what has been read beyond it."""
    while b"\r\n\r\n" not in data:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("a record ends within its header")
        data += piece
    end = data.index(b"\r\n\r\n") + 4
    return data[:end], data[end:]


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_record(pieces: Iterator[bytes], payloads: bool = False) -> tuple:
    """One record from the inflated pieces of its member: the columns of ``read_archives``."""
    head, data = _until_blank_line(pieces, b"")
    if not head.startswith(b"WARC/"):
        raise ValueError("a record doesn't start with its version")
    warc, http = _fields(head), {}
    left, size = int(warc["content-length"]), 0
    block, payload, kept = hashlib.sha1(), hashlib.sha1(), []
    if warc.get("content-type", "").startswith("application/http"):
        head, data = _until_blank_line(pieces, data)
        http = _fields(head)
        block.update(head)
        left -= len(head)
    while True:
        part, data = data[:left], data[left:]
        left -= len(part)
        size += len(part)
        block.update(part)
        payload.update(part)
        if payloads:
            kept.append(part)
        if not left:
            break
        data = next(pieces, None)
        if data is None:
            raise ValueError("a record is shorter than its content length")
    if data + b"".join(pieces) != b"\r\n\r\n":
        raise ValueError("a record is longer than its content length")
    revisit = warc.get("warc-type") == "revisit"
    stated = {name: warc.get(f"warc-{name}-digest", "").removeprefix("sha1:") for name in ("block", "payload")}
    verified = stated["block"] in ("", _digest(block)) and (revisit or stated["payload"] in ("", _digest(payload)))
    named = lambda field: unquote(name[len(_KEY) + 1 : -1]) if (name := warc.get(field, "")).startswith(f"<{_KEY}") else None
    return (
        named("warc-record-id"), warc.get("warc-type"), named("warc-refers-to"), warc.get("warc-target-uri"),
        int(http.get("content-length", 0)) if revisit else size, stated["payload"] if revisit else _digest(payload), verified,
        *([b"".join(kept)] if payloads else []),
    )


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """Every record of the archives named in column ``archive``, with its payload if asked for.

    ``verified`` tells whether block and payload have the digests that the record states.
    A revisit has the length and digest of the payload it refers to.  Records
    inflate piece by piece.  A broken frame stops the job with the archive's name.
    """
    names = [field.split()[0] for field in _RECORDS.split(", ")] + ["payload"] * payloads
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.bool_()] + [pa.binary()] * payloads

    def read(batches):
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                store, path = _located(archive)
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    try:
                        for pieces in _members(stream):
                            rows.append(read_record(pieces, payloads))
                            held += len(rows[-1][-1]) if payloads else 0
                            if len(rows) == 10_000 or held > 64 * PIECE:
                                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                                rows, held = [], 0
                    except (ValueError, KeyError, zlib.error) as fault:
                        raise ValueError(f"{archive}: {fault}") from fault
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = archives.select("archive")
    return map_batches(files.repartition(max(1, files.count())), read, _RECORDS + (", payload binary" if payloads else ""))
