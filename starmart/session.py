"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "starmart.warehouse.path"


def build_session(
    app_name: str = "starmart",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings this library relies on.

    Adaptive execution re-plans joins and shuffles at runtime: it turns a join
    into a broadcast join only when the measured side is small, splits skewed
    partitions, and coalesces small shuffle partitions.  The session time zone
    is pinned so that no result depends on the machine's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session; only when it is unset (a local test session) a
    fresh folder under the session's warehouse is taken.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    local = os.path.join(_strip_scheme(warehouse_root(spark)), "_checkpoints")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def warehouse_root(spark: SparkSession) -> str:
    """Folder where published star tables, rejects and answers are written.

    Set ``starmart.warehouse.path`` to choose it; otherwise a ``starmart``
    folder under the session's ``spark.sql.warehouse.dir`` is used.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/starmart"


def new_run_id() -> str:
    """A unique, sortable-enough id for one run's output folders."""
    return uuid.uuid4().hex[:12]


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ship_python_code() -> None:
    """Send this library's Python functions to executors by value.

    Operators that run Python on executors (Arrow-batched ``mapInPandas`` and
    the Python data sources) then work even where the package is not
    installed on the workers.
    """
    import starmart
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(starmart)
