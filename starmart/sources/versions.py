"""Published tables: several become visible together, or none of them.

Every write goes to a new folder.  A small version file then names, for each table
of the warehouse, the folders that hold its rows.  The newest version counts, so
creating that one file is what publishes.  A job stopped before it leaves the earlier
tables as they were, and no folder in use is ever moved, changed or deleted; a
retention job may expire folders that no recent version names.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starmart.session import new_run_id

#: Tables written at the same time.
WRITERS = 6


class Superseded(RuntimeError):
    """Another job published since this one read the tables."""


@dataclass(frozen=True)
class Version:
    """Which folders, relative to the warehouse root, hold each table's rows.

    ``deliveries`` names the folders that each delivery brought, by table.
    """

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    deliveries: dict[str, dict[str, list[str]]] = field(default_factory=dict)


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    located = jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located, jvm


def current_version(spark: SparkSession, root: str) -> Version:
    """The newest version; an empty one if nothing is published yet."""
    fs, folder, jvm = _file_system(spark, f"{root}/_versions")
    found = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    newest = max((path for path in found if path.getName().endswith(".json")), key=lambda p: p.getName(), default=None)
    if newest is None:
        return Version()
    stream = fs.open(newest)
    try:
        return Version(**json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def switch_version(spark: SparkSession, root: str, version: Version) -> None:
    """Make ``version`` the current one, unless its number has been taken."""
    fs, path, jvm = _file_system(spark, f"{root}/_versions/{version.number:010d}.json")
    draft = jvm.org.apache.hadoop.fs.Path(f"{root}/_versions/draft-{new_run_id()}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(asdict(version)).encode()))
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(draft, path):
        raise Superseded(f"{root} has a version {version.number} already")


def write_tables(frames: dict[str, DataFrame], root: str) -> dict[str, list[str]]:
    """Write tables to new folders, several at a time, without publishing them."""
    run = new_run_id()

    def write(name: str) -> None:
        frames[name].write.mode("errorifexists").parquet(f"{root}/data/{run}/{name}")

    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        list(pool.map(write, frames))
    return {name: [f"data/{run}/{name}"] for name in frames}


def publish_written(spark: SparkSession, root: str, written: dict[str, list[str]]) -> Version:
    """Make written tables visible together; they replace those of the same names.

    Tables built by deliveries are no longer so once one of them is replaced.
    """
    while True:
        latest = current_version(spark, root)
        kept = latest.deliveries if not any(set(parts) & set(written) for parts in latest.deliveries.values()) else {}
        version = Version(latest.number + 1, latest.tables | written, kept)
        try:
            switch_version(spark, root, version)
        except Superseded:  # add to the version that came first
            continue
        return version


def publish_tables(frames: dict[str, DataFrame], root: str) -> Version:
    """Write tables and make them visible together."""
    root = root.rstrip("/")
    spark = next(iter(frames.values())).sparkSession
    return publish_written(spark, root, write_tables(frames, root))


def read_table(spark: SparkSession, root: str, name: str, version: Version | None = None) -> DataFrame:
    """A table as of ``version``, by default the current one."""
    root = root.rstrip("/")
    folders = (version or current_version(spark, root)).tables.get(name)
    if not folders:
        raise LookupError(f"no table {name} is published in {root}")
    return spark.read.parquet(*(f"{root}/{folder}" for folder in folders))
