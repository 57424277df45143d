"""The store service: one JSON record per store number, read in parallel.

A Python data source reads the number of stores once, on the driver, then
splits the numbers ``0..n-1`` into ranges; each executor task fetches its
range, one request per store, with the access key header on every request.
A failed request is retried a few times and then fails the job, so a
partial table is never returned; each number yields exactly one row however
many times its request is retried.
"""

from __future__ import annotations

import importlib
import json
import time
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from starmart.schemas import RAW_SCHEMAS
from starmart.session import ship_python_code

STORE_FIELDS = [f.name for f in RAW_SCHEMAS["store_details"].fields]


def http_get(url: str, headers: dict[str, str], timeout: float) -> bytes:
    """Fetch ``url`` with ``headers``; raises on an error status."""
    request = urllib.request.Request(url, headers=headers)
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


def _transport(name: str | None):
    if not name:
        return http_get
    module, _, func = name.partition(":")
    return getattr(importlib.import_module(module), func)


def _fetch_json(options: dict, url: str):
    get = _transport(options.get("transport"))
    headers = {options.get("key_header", "x-api-key"): options.get("api_key", "")}
    attempts = int(options.get("retries", "3")) + 1
    for attempt in range(attempts):
        try:
            return json.loads(get(url, headers, float(options.get("timeout", "30"))))
        except Exception:
            if attempt + 1 == attempts:
                raise
            time.sleep(min(2.0 ** attempt * 0.1, 5.0))


class IdRange(InputPartition):
    def __init__(self, start: int, stop: int):
        self.start = start
        self.stop = stop


class StoreServiceReader(DataSourceReader):
    def __init__(self, schema, options):
        self.options = dict(options)
        self.count = int(_fetch_json(self.options, self.options["count_url"])["number_stores"])

    def partitions(self):
        parts = max(1, min(int(self.options.get("partitions", "8")), self.count or 1))
        step = -(-self.count // parts) if self.count else 0
        return [IdRange(lo, min(lo + step, self.count)) for lo in range(0, self.count, step or 1)] or [IdRange(0, 0)]

    def read(self, partition):
        template = self.options["record_url"]
        for number in range(partition.start, partition.stop):
            record = _fetch_json(self.options, template.format(index=number))
            yield tuple([number] + [None if record.get(f) is None else str(record.get(f)) for f in STORE_FIELDS[1:]])


class StoreServiceSource(DataSource):
    """Data source ``store_service``: options ``count_url``, ``record_url`` (with
    ``{index}``), ``api_key``, ``key_header``, ``partitions``, ``retries``,
    ``timeout`` and ``transport`` (``module:function`` fetching a URL)."""

    @classmethod
    def name(cls):
        return "store_service"

    def schema(self):
        return RAW_SCHEMAS["store_details"]

    def reader(self, schema):
        return StoreServiceReader(schema, self.options)


def read_store_service(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Every store record from the service, one row per store number."""
    ship_python_code()
    spark.dataSource.register(StoreServiceSource)
    return spark.read.format("store_service").options(**options).load()
