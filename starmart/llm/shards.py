"""Split documents into shards of near equal size with a k-d tree over their metadata.

Each tree node cuts its documents at the weighted median of the dimension in
which they spread widest, until every leaf is one shard.  Medians come from
histograms that executors add up; only the cuts return to the driver.
Documents that agree in that dimension are ordered by a hash of their text, so a
dominant source is cut too while copies of a text stay together.  Heavy groups of
copies are placed first and other texts fill the gaps.  Only where these do not suffice is a
group divided, by a hash of doc_id.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.staging import small_or_plain, staged

DIMENSIONS = ["d_size", "d_lang", "d_source"]
#: A histogram cell up to this share of what belongs left of a cut is not divided further.
TOLERANCE = 0.005
#: A group of copies is divided only if more than this share would be missing there.
MISSING = 0.03
#: Documents numbered by one task at a time.
BUCKET_ROWS = 20_000

_CELLS = 1 << 16
#: A node's cut: dimension and cell, and for texts in that cell the groups on each side, the last other text on the left and the group divided.
CUT = "node:int,right:int,axis:int,share:double,rest:double,at:int,divided:boolean,on_left:array<int>,on_right:array<int>,text_cut:int,split:int,row_cut:int"


def _hash_code(value: Column, shift: int = 0) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(value), shift), F.lit(_CELLS)).cast("int")


def _coordinate() -> Column:
    """The coordinate in the dimension that a row's node is cut in."""
    return F.element_at(F.array(*DIMENSIONS), F.col("axis"))


def describe_documents(documents: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 1), text_crc32 and the coordinates of every document.

    A null text counts as an empty one.  Copies of a text take the least language and source among them.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.octet_length(data) + 1).cast("bigint")
    rows = staged(
        documents.select("doc_id", "lang", "source", size.alias("size"), F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("text_key")),
        "document-sizes",
    )
    copied = rows.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("lang").alias("first_lang"), F.min("source").alias("first_source"))
    copied = small_or_plain(staged(copied.where("copies > 1"), "copied-texts"))
    placed = rows.join(copied, "text_key", "left").withColumns({
        "lang": F.when(F.col("copies").isNull(), F.col("lang")).otherwise(F.col("first_lang")),
        "source": F.when(F.col("copies").isNull(), F.col("source")).otherwise(F.col("first_source")),
    })
    return staged(
        placed.select(
            "doc_id", "size", "text_crc32",
            F.least(F.lit(_CELLS - 1), (F.log2("size") * (_CELLS // 32)).cast("int")).alias("d_size"),
            _hash_code(F.col("lang")).alias("d_lang"), _hash_code(F.col("source")).alias("d_source"),
            _hash_code(F.col("text_key")).alias("text_cell"), _hash_code(F.col("doc_id"), 16).alias("row_cell"),
        ),
        "document-places",
    )


def _cut_table(spark: SparkSession, cuts: dict[int, dict]) -> DataFrame:
    """The cuts as a table with one row per tree node; there are no more nodes than shards."""
    rows = F.from_json(F.lit(json.dumps(list(cuts.values()))), f"array<struct<{CUT}>>")
    return F.broadcast(spark.range(1).select(F.inline(rows)))


def _reaching(rows: DataFrame, cell: str) -> dict[int, Row]:
    """For each node the first ``cell`` (at), in order, up to which its rows weigh ``rest``, and all they weigh."""
    cells = rows.groupBy("node", "rest", cell).agg(F.sum("size").alias("weight"))
    upto = cells.withColumn("upto", F.sum("weight").over(Window.partitionBy("node").orderBy(cell)))
    reached = F.min(F.when(F.col("upto") >= F.col("rest"), F.struct(F.col(cell).alias("at"), "weight", "upto")))
    return {row.node: row for row in upto.groupBy("node").agg(reached.alias("cell"), F.sum("weight").alias("total")).collect()}  # one row per tree node


def _find_cuts(rows: DataFrame, leaves: dict[int, int]) -> dict[int, dict]:
    """Where to cut each node that has several shards below it."""
    spark, cuts = rows.sparkSession, {}
    spread = [(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]
    for row in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *spread).collect():  # one row per tree node
        left = leaves[row.node] // 2
        if left:
            share = row.bytes * left / leaves[row.node]
            widest = max(range(len(DIMENSIONS)), key=lambda k: row[DIMENSIONS[k]])
            cuts[row.node] = {"node": row.node, "right": row.node + left, "axis": widest + 1, "share": share, "rest": share, "divided": False, "on_left": [], "on_right": []}
    placed = lambda: rows.join(_cut_table(spark, cuts), "node").withColumn("coordinate", _coordinate())
    for node, found in _reaching(placed(), "coordinate").items():
        cut, cell = cuts[node], found.cell
        cut |= {"at": cell.at, "rest": cut["rest"] - cell.upto + cell.weight, "divided": cell.weight > TOLERANCE * cut["share"]}
    if not any(cut["divided"] for cut in cuts.values()):
        return cuts

    # Heavy groups of copies go where they fit, the heaviest first; there are at most 2 / TOLERANCE in a node.
    inside = lambda: placed().where(F.col("divided") & (F.col("coordinate") == F.col("at")))
    groups = inside().groupBy("node", "share", "text_cell").agg(F.sum("size").alias("weight")).where(F.col("weight") > TOLERANCE * F.col("share"))
    for row in sorted(groups.collect(), key=lambda row: (-row.weight, row.text_cell)):
        cut = cuts[row.node]
        fits = row.weight <= cut["rest"]
        cut["on_left" if fits else "on_right"].append(row.text_cell)
        cut["rest"] -= row.weight * fits

    # All other texts fill up what is left, in the order of their hashes.
    heavy = F.array_contains(F.concat("on_left", "on_right"), F.col("text_cell"))
    light = _reaching(inside().where(~heavy), "text_cell")
    for node, cut in cuts.items():
        found = light.get(node)
        cut["text_cut"] = found.cell.at if found and found.cell else _CELLS
        cut["rest"] -= (found.cell.upto if found.cell else found.total) if found else 0
        if cut["divided"] and cut["on_right"] and cut["rest"] > MISSING * cut["share"]:
            cut["split"] = cut["on_right"].pop()
    if any("split" in cut for cut in cuts.values()):
        for node, found in _reaching(inside().where(F.col("text_cell") == F.col("split")), "row_cell").items():
            cuts[node]["row_cut"] = found.cell.at
    return cuts


def kd_shards(places: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Add ``shard`` (from 0) to the rows of ``describe_documents``.

    Give the number of shards, or the bytes a shard should hold at most on average.
    Repeated rows and texts of equal coordinates are told apart by the hash of their text, then of
    doc_id.  Without rows there are no shards.
    """
    total = places.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total / target_bytes))
    leaves = {0: shards}  # node (its first shard): shards below it
    rows = places.withColumn("node", F.lit(0))
    text = F.col("text_cell")
    beyond = (
        F.when(_coordinate() != F.col("at"), _coordinate() > F.col("at"))
        .when(~F.col("divided") | F.array_contains("on_left", text), False)
        .when(text == F.col("split"), F.col("row_cell") > F.col("row_cut"))
        .when(F.array_contains("on_right", text), True)
        .otherwise(text > F.col("text_cut"))
    )
    while total and max(leaves.values()) > 1:
        cuts = _cut_table(places.sparkSession, _find_cuts(rows, leaves))
        rows = staged(rows.join(cuts, "node", "left").select(*places.columns, F.when(beyond, F.col("right")).otherwise(F.col("node")).alias("node")), "tree-nodes")
        leaves = {node: count for first, below in leaves.items() for node, count in ((first, below // 2 or 1), (first + below // 2, below - below // 2))}
    return rows.withColumnRenamed("node", "shard")


def number_rows(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``slot``, which numbers the rows of each ``group`` from 0 without gaps.

    Hash buckets of bounded size are numbered apart and shifted by the rows in the
    buckets before them, so no task sorts a whole group.
    """
    buckets = max(1, rows.count() // BUCKET_ROWS)
    rows = staged(rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))), "bucketed-rows")
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
    offsets = staged(sizes.select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")), "bucket-offsets")
    numbered = rows.withColumn("_place", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(key, *(c for c in rows.columns if c not in (key, group, "_bucket")))))
    return numbered.join(small_or_plain(offsets), [group, "_bucket"]).withColumn("slot", F.col("_before") + F.col("_place") - 1).drop("_bucket", "_before", "_place")
