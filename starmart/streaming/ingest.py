"""Continuous loads of sale times and order lines, and running aggregates.

Each job reads a folder of landing files as a stream and writes with
``foreachBatch``.  Every micro-batch writes only its own ``batch_id``
partition, staged and renamed into place once complete, and the checkpoint
records which batches committed.  A restart re-runs at most the unfinished
batch; if that batch's partition was already published, the replay writes
nothing, so no row is lost or applied twice and no file is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.rows import REASON, first_failed_rule
from starmart.plans.cleaning import (
    SALE_TIME_COLUMNS,
    clean_sale_time_rows,
    conform_orders,
    sale_time_rules_and_output,
)
from starmart.plans.measures import money, priced_lines
from starmart.plans.star import Star
from starmart.schemas import RAW_SCHEMAS
from starmart.sources.sinks import publish_once
from starmart.sources.versions import publish_tables

c = F.col
BATCH = "batch_id"


def landing_stream(spark: SparkSession, path: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """Raw rows of ``table`` from Parquet files landing under ``path``, oldest first."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    publish_once(df, f"{path}/{BATCH}={batch_id}", f"{path}/_staging/{BATCH}={batch_id}")


def _split_and_write(batch: DataFrame, batch_id: int, outputs: list[tuple[DataFrame, str]]) -> None:
    """Write several outputs of one micro-batch from a single evaluation.

    The batch is cached and counted first, which runs any stateful operator
    once and commits its state even when a replay finds every output already
    published; the outputs are then written from the cache.
    """
    batch.persist()
    try:
        batch.count()
        for df, path in outputs:
            _write_batch(df, path, batch_id)
    finally:
        batch.unpersist()


def read_batched(spark: SparkSession, path: str) -> DataFrame:
    """The rows written by a batched stream, without the batch column."""
    return spark.read.parquet(path).drop(BATCH)


def stream_sale_times(
    spark: SparkSession, source: DataFrame, out_root: str, checkpoint: str
) -> StreamingQuery:
    """Append newly seen clean sales to ``{out_root}/dim_date_times`` as files arrive.

    Rows are cleaned as the batch loader cleans them; rejects go to
    ``{out_root}/rejected/dim_date_times``.  A sale already seen (equal in
    all six columns, in any earlier batch) is dropped by the stream's
    de-duplication state, kept in the checkpoint, so no batch re-reads the
    published table; late rows are never dropped (there is no watermark).
    Rejected rows keep their file and row key in the de-duplication key, so
    each of them reaches the rejects table.
    """
    table = f"{out_root}/dim_date_times"
    rejects = f"{out_root}/rejected/dim_date_times"
    raw_columns = source.columns
    d, rules, output = sale_time_rules_and_output(source)
    evaluated = d.withColumn(REASON, first_failed_rule(rules)).select(
        *raw_columns,
        c(REASON),
        *[col.alias(f"_clean_{name}") for col, name in zip(output, SALE_TIME_COLUMNS)],
        F.when(c(REASON).isNotNull(), c("source_file")).alias("_rejected_file"),
        F.when(c(REASON).isNotNull(), c("row_key")).alias("_rejected_key"),
    )
    key = [f"_clean_{x}" for x in SALE_TIME_COLUMNS] + [REASON, "_rejected_file", "_rejected_key"]
    unique = evaluated.dropDuplicates(key)

    def process(batch: DataFrame, batch_id: int) -> None:
        kept = batch.filter(c(REASON).isNull()).select(*[c(f"_clean_{x}").alias(x) for x in SALE_TIME_COLUMNS])
        rejected = batch.filter(c(REASON).isNotNull()).select(*raw_columns, REASON)
        _split_and_write(batch, batch_id, [(kept, table), (rejected, rejects)])

    return unique.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_orders_load(
    spark: SparkSession, source: DataFrame, out_root: str, checkpoint: str
) -> StreamingQuery:
    """Append conformed order rows to ``{out_root}/orders_table`` in micro-batches, exactly once."""
    table = f"{out_root}/orders_table"
    rejects = f"{out_root}/rejected/orders_table"

    def process(batch: DataFrame, batch_id: int) -> None:
        cleaned = conform_orders(batch)
        _split_and_write(batch, batch_id, [(cleaned.kept, table), (cleaned.rejected, rejects)])

    return source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_monthly_revenue(
    spark: SparkSession, source: DataFrame, star: Star, out_root: str, checkpoint: str
) -> StreamingQuery:
    """Keep revenue per year and month current as order rows stream in.

    Each conformed row is joined to the (static) product and sale-time
    dimensions; the running totals live in the checkpointed state store, one
    entry per year and month, and the whole small result is republished
    after every micro-batch.
    """
    orders = conform_orders(source).kept
    lines = priced_lines(orders, star.products).join(
        star.sale_times.select("date_uuid", "year", "month"), "date_uuid"
    )
    totals = lines.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("product_quantity").alias("units"),
        F.sum("line_sales").alias("sales"),
    )
    target = "monthly_revenue"

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "year", "month", c("orders").cast("bigint").alias("orders"),
            c("units").cast("bigint").alias("units"), money(c("sales")).alias("total_sales"),
        )
        publish_tables({target: out}, out_root)

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_daily_sale_counts(
    spark: SparkSession, source: DataFrame, out_root: str, checkpoint: str
) -> StreamingQuery:
    """Count sales per calendar day as sale-time files arrive, late rows included.

    A sale delivered again counts once: de-duplication state holds each
    distinct clean sale (no watermark, since no row may be dropped as late),
    and the per-day counts are updated and republished after each batch.
    """
    rows = clean_sale_time_rows(source).kept.dropDuplicates(SALE_TIME_COLUMNS)
    per_day = rows.groupBy(
        F.make_date(c("year").cast("int"), c("month").cast("int"), c("day").cast("int")).alias("sale_date")
    ).agg(F.count(F.lit(1)).alias("sales"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_tables({"daily_sale_counts": batch}, out_root)

    return (
        per_day.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
