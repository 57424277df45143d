"""Operators that need a global order: dense positions and the previous row.

A global sort through one task does not scale, so both operators range
partition the rows on the sort key, work inside each partition, and stitch
partitions together with a per-partition summary (one row per partition,
broadcast back).  Sorting on the whole key, including tie-breakers, lets the
range partitioner split even a very frequent leading value across tasks.

The range-partitioned rows are checkpointed once to the session's checkpoint
folder: the summary and the per-partition work then read the same
partitions, so partition numbers agree between them (two independent range
exchanges could sample different bounds).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.session import checkpoint_dir, ship_python_code

c = F.col
_PART = "_range_part"


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_index(df: DataFrame, order: list[Column], name: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Add ``name``: each row's position 0..n-1 in the given order, no gaps or repeats.

    Rows are range partitioned and sorted within each partition; a row's
    position inside its partition comes from ``monotonically_increasing_id``
    (partition id in the upper bits, position in the lower), and each
    partition's offset is the running count of the partitions before it.
    The order must be total (unique) for positions to be reproducible.
    """
    n = _partition_count(df, partitions)
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumns({_PART: F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = c("_mid") - F.shiftleft(c(_PART).cast("bigint"), 33)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, c("_offset") + local)
        .drop(_PART, "_mid", "_offset")
    )


def previous_in_order(
    df: DataFrame,
    value: str,
    tie_breakers: list[str],
    previous: str = "previous_value",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``previous``: the ``value`` of the row just before, over all rows in
    ``(value, *tie_breakers)`` order; null for the first row.

    ``value`` must be a bigint (for example epoch seconds).  Within each range
    partition the shift runs vectorised over Arrow batches, carrying the last
    value across batches; the first row of a partition takes the largest
    value of the nearest earlier non-empty partition.
    """
    ship_python_code()
    n = _partition_count(df, partitions)
    order = [c(value)] + [c(t) for t in tie_breakers]
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    summary = ranged.groupBy(_PART).agg(F.max(value).alias("_last"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    boundaries = summary.select(_PART, F.max("_last").over(before).alias("_boundary"))

    schema = StructType(ranged.schema.fields + [StructField(previous, LongType(), True)])

    def shift(batches):
        last = pa.nulls(1, pa.int64())
        for batch in batches:
            values = pa.concat_arrays([last, batch.column(value)])
            last = values[-1:]
            yield pa.RecordBatch.from_arrays([*batch.columns, values[:-1]], [*batch.schema.names, previous])

    shifted = ranged.mapInArrow(shift, schema)
    return (
        shifted.join(F.broadcast(boundaries), _PART)
        .withColumn(previous, F.coalesce(c(previous), c("_boundary")))
        .drop(_PART, "_boundary")
    )


def previous_of_key(df: DataFrame, key: str, order: list[str], previous: str = "previous", partitions: int | None = None) -> DataFrame:
    """Add ``previous``: the ``order`` columns of the row just before among those of the same ``key``.

    It is a struct, null for a key's first row; a null key counts as a value.  ``order`` must be total within a key and hold no
    nulls.  Rows are range partitioned on key and order together, so a key with very many
    rows spreads over several partitions.
    """
    checkpoint_dir(df.sparkSession)
    columns = [c(name) for name in (key, *order)]
    ranged = df.repartitionByRange(_partition_count(df, partitions), *columns).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    # The last row of each partition precedes the first one of the next that has any.
    last = ranged.groupBy(_PART).agg(F.max(F.struct(*columns)).alias("_last"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    boundaries = last.select(_PART, F.max("_last").over(before).alias("_boundary"))
    inside = F.lag(F.struct(*order)).over(Window.partitionBy(_PART, key).orderBy(*order))
    across = F.when(c("_boundary")[key].eqNullSafe(c(key)), F.struct(*[c("_boundary")[name].alias(name) for name in order]))
    return ranged.withColumn(previous, inside).join(F.broadcast(boundaries), _PART).withColumn(previous, F.coalesce(previous, across)).drop(_PART, "_boundary")


def values_at_ranks(df: DataFrame, value: str, ranks: list[int], partitions: int | None = None) -> list:
    """The values at the given ranks (1 = smallest) among the non-null ones, exactly.

    Equal values are counted together and range partitioned; only the partitions that hold
    a wanted rank are looked through.  A rank beyond the last value gives None.
    """
    checkpoint_dir(df.sparkSession)
    counts = df.where(c(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(_partition_count(df, partitions), value).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    upto, places = 0, {}
    for row in ranged.groupBy(_PART).agg(F.sum("_n").alias("_n")).orderBy(_PART).collect():  # one row per partition
        for rank in ranks:
            if upto < rank <= upto + row._n:
                places[rank] = (row[_PART], rank - upto)
        upto += row._n
    if not places:
        return [None] * len(ranks)
    upto = F.sum("_n").over(Window.partitionBy(_PART).orderBy(value))
    near = ranged.where(c(_PART).isin([part for part, _ in places.values()])).withColumn("_upto", upto)
    wanted = [F.min(F.when((c(_PART) == part) & (c("_upto") >= rank), c(value))).alias(f"r{k}") for k, (part, rank) in enumerate(places.values())]
    found = dict(zip(places, near.agg(*wanted).first()))
    return [found.get(rank) for rank in ranks]
