"""Writing single tables.

``write_new_table`` refuses to touch an existing table.  ``publish_once`` makes one
part of a growing table visible once it is complete.  Tables that a job replaces are
published by :mod:`starmart.sources.versions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import new_run_id


class TableExists(RuntimeError):
    """The target table already exists."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_new_table(df: DataFrame, path: str) -> int:
    """Write ``df`` as a new Parquet table at ``path``; fail if it exists.

    Returns the number of rows written, read back from the written files.
    No row-index column is added.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise TableExists(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).count()


def publish_once(df: DataFrame, target: str, staging_root: str) -> bool:
    """Write ``df`` to ``target`` unless an earlier attempt already published it.

    The rows go to a fresh staging folder under ``staging_root`` and are
    renamed into place only when complete, so ``target`` is either absent or
    whole.  A replayed attempt of the same deterministic batch finds it
    complete and writes nothing; nothing is ever deleted.  Returns whether
    this call published.
    """
    spark = df.sparkSession
    fs, target_path, jvm = _fs(spark, target)
    if fs.exists(target_path):
        return False
    staging = f"{staging_root.rstrip('/')}/{new_run_id()}"
    df.write.mode("errorifexists").parquet(staging)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target_path):
        if fs.exists(target_path):
            return False
        raise RuntimeError(f"could not publish {target}")
    return True
