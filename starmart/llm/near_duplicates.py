"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Each document is the set of its distinct five-word shingles.  A signature has
one minimum per hash function; each (coordinate, value) pair is a posting key.

1. Documents with equal sets collapse into one *text*, however many copies exist.
2. Two similar texts agree in at least m of the n keys (``least_matches``), so they
   share one among each text's first n - m + 1 keys, rarest first.  Only those keys
   are posted; a key that one text holds is skipped.
3. Within a key every text is compared with one leader, not with all others.  Linked
   texts merge into groups, and texts that agree in fewer keys into looser clusters.
4. Groups of a large cluster are compared in blocks of texts inside tasks.  All other
   texts of different groups that share a key are compared pair by pair.  So a large
   group of copies never yields all its pairs, and no link that joins two groups is lost.

A pair counts if enough coordinates agree and the full shingle sets are similar.
Two texts at exactly the wanted similarity agree in fewer than m keys with a chance
of about 3 in 100,000; more similar ones far less.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.executors import map_batches, ship_package
from starmart.llm.staging import small_or_plain, staged
from starmart.llm.word_hashes import byte_codes, mix, sequence_hashes, word_hashes

SHINGLE_WORDS = 5
COORDINATES = 64
#: Texts compared at once within a large cluster; smaller clusters are compared pair by pair.
BLOCK_TEXTS = 128
#: Share of the necessary matches from which a text joins the cluster of a leader.
CLUSTER_PERCENT = 60


def least_matches(percent: int) -> int:
    """Coordinates that texts of this similarity share, less 4.2 standard deviations."""
    share = percent / 100
    return math.floor(COORDINATES * share - 4.2 * math.sqrt(COORDINATES * share * (1 - share)))


def _shingles(text: bytes | None) -> np.ndarray:
    return np.unique(sequence_hashes(word_hashes(text, byte_codes()), SHINGLE_WORDS))


def _set_hash(shingles: np.ndarray) -> int:
    total = np.array([len(shingles)], np.uint64) + mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(mix(total).view(np.int64)[0])


def _signature(shingles: np.ndarray) -> np.ndarray:
    """One posting key per coordinate: the top 32 bits of its minimum, then its number."""
    salts = mix(np.arange(COORDINATES, dtype=np.uint64))[:, None]
    factors = mix(np.arange(COORDINATES, 2 * COORDINATES, dtype=np.uint64))[:, None] | np.uint64(1)
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, ((shingles[None, at : at + 2048] ^ salts) * factors).min(axis=1), out=least)
    return ((least >> np.uint64(32)) * np.uint64(COORDINATES) + np.arange(COORDINATES, dtype=np.uint64)).astype(np.int64)


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, hashes, keys = [], [], []
        for text in batch.column(1):
            shingles = _shingles(text.as_py())
            sizes.append(len(shingles))
            hashes.append(_set_hash(shingles) if len(shingles) else None)
            keys.append(_signature(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "text_key", "signature"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column(1):
            shingles = _shingles(text.as_py())
            if len(shingles):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_hash(shingles)], pa.int64()), pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))],
                    ["text_key", "shingles"],
                )


def _posted(texts: DataFrame, percent: int) -> DataFrame:
    """(key, text_key, n_shingles): the necessary keys of each text that another text holds too."""
    keys = texts.select("text_key", "n_shingles", F.explode("signature").alias("key"))
    shared = staged(keys.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1"), "signature-keys")
    by_text = Window.partitionBy("text_key")
    return (
        keys.join(shared, "key")
        .withColumn("rank", F.row_number().over(by_text.orderBy("holders", "key")))
        .withColumn("lone", COORDINATES - F.count("*").over(by_text))
        .where(F.col("rank") + F.col("lone") <= COORDINATES - least_matches(percent) + 1)
        .select("key", "text_key", "n_shingles")
    )


def _agreeing(pairs: DataFrame, texts: DataFrame, percent: int, matches: int) -> DataFrame:
    """The pairs (a, b) of similar size that agree in at least ``matches`` coordinates."""
    side = lambda name: texts.select(F.col("text_key").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("signature").alias(f"s_{name}"))
    return (
        pairs.join(side("b"), "b").join(side("a"), "a")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .withColumn("matches", F.size(F.array_intersect("s_a", "s_b")))
        .where(F.col("matches") >= matches)
        .select("a", "b", "n_a", "n_b", "matches")
    )


def _sets_of(keys: DataFrame, texts: DataFrame, documents: DataFrame) -> DataFrame:
    """(text_key, shingles) with the full sets of the texts in ``keys``, read again from one copy each."""
    ids = staged(texts.join(keys.distinct(), "text_key").select("doc_id"), "documents-to-compare")
    found = map_batches(documents.join(small_or_plain(ids), "doc_id", "leftsemi"), _full_sets, "text_key bigint, shingles array<bigint>")
    return staged(found.dropDuplicates(["text_key"]), "shingle-sets")


def _similar(likely: DataFrame, texts: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    sets = _sets_of(likely.select(F.explode(F.array("a", "b")).alias("text_key")), texts, documents)
    both = F.size(F.array_intersect("x_a", "x_b"))
    return (
        likely.join(sets.select(F.col("text_key").alias("b"), F.col("shingles").alias("x_b")), "b")
        .join(sets.select(F.col("text_key").alias("a"), F.col("shingles").alias("x_a")), "a")
        .where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both))
        .select("a", "b")
    )


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    counts = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(columns[-1]) + 1, 8192):
        part = slice(*np.searchsorted(columns, [first, first + 8192]))
        holds = np.zeros((len(sets), 8192), np.float32)
        holds[owners[part], columns[part] - first] = 1
        counts += holds @ holds.T
    return counts


def _block_links(percent: int):
    """A function that compares all texts of two blocks and returns only links that join separate groups."""

    def compare(table: pa.Table) -> pa.Table:
        keys = table["text_key"].to_pylist()
        sets = [row.values.to_numpy() for row in table["shingles"].combine_chunks()]
        common, sizes = _common(sets), np.array([len(s) for s in sets])
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        groups = np.unique(table["part"].to_numpy(), return_inverse=True)[1]
        links = []
        for a, b in np.argwhere(np.triu(linked, 1)):
            if groups[a] != groups[b]:
                links.append((keys[a], keys[b]))
                groups[groups == groups[b]] = groups[a]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def _links_in_clusters(members: DataFrame, texts: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links between the groups (``part``) of each large cluster in ``members`` (text_key, cluster, texts, part).

    A cluster is dealt into blocks, and every two blocks meet in one task, so no task holds a whole
    cluster and no pair becomes a row.
    """
    sets = _sets_of(members.select("text_key"), texts, documents)
    blocks = F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int")
    dealt = members.withColumn("block", F.pmod(F.xxhash64("text_key"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("text_key", "cluster", "part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    ship_package(members.sparkSession)
    return dealt.join(sets, "text_key").groupBy("cluster", "low", "high").applyInArrow(_block_links(percent), "a bigint, b bigint")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of the undirected ``links`` (a, b); a component is named by its least node.

    Every node hooks onto its least smaller neighbour, the resulting trees are
    flattened by pointer jumping, and the links between trees form the next,
    smaller graph.  All state stays in tables; a hub's links are only counted down
    by a minimum, which combines before the shuffle.
    """
    links = staged(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    nodes = None
    while not links.isEmpty():
        tree = staged(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component")), "tree")
        while True:
            upper = tree.select(F.col("node").alias("component"), F.col("component").alias("top"))
            if tree.join(upper, "component", "leftsemi").isEmpty():
                break
            tree = staged(tree.join(upper, "component", "left").select("node", F.coalesce("top", "component").alias("component")), "tree")
        to = lambda name: tree.select(F.col("node").alias(name), F.col("component").alias(f"new_{name}"))
        if nodes is None:
            nodes = tree
        else:
            moved = nodes.join(tree.select(F.col("node").alias("component"), F.col("component").alias("top")), "component", "left")
            nodes = staged(moved.select("node", F.coalesce("top", "component").alias("component")).union(tree.join(nodes, "node", "leftanti")), "components")
        links = links.join(to("a"), "a", "left").join(to("b"), "b", "left").select(F.coalesce("new_a", "a").alias("a"), F.coalesce("new_b", "b").alias("b"))
        links = staged(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    return nodes if nodes is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicate_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` per cent.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, n_shingles, component_id (the least doc_id reachable over links, its own
    included) and kept (true for that least document), one row per input row.
    Null, empty and blank texts have no shingles and stay alone; a text of fewer
    than five words is one shingle.  Rows without a doc_id are linked with nothing
    and kept.  Rows that repeat a doc_id share its verdict if their texts agree.
    """
    source = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    prints = staged(map_batches(source, _fingerprint, f"doc_id {id_type}, n_shingles bigint, text_key bigint, signature array<bigint>"), "fingerprints")
    texts = staged(
        prints.where("doc_id is not null and n_shingles > 0")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "distinct-texts",
    )
    posted = staged(_posted(texts, percent), "postings")

    leaders = posted.groupBy("key").agg(F.min("text_key").alias("a"))
    near_leader = posted.join(leaders, "key").where("a <> text_key").select("a", F.col("text_key").alias("b")).distinct()
    matches = least_matches(percent)
    related = staged(_agreeing(near_leader, texts, percent, matches * CLUSTER_PERCENT // 100), "related-pairs")
    links = staged(_similar(related.where(F.col("matches") >= matches), texts, source, percent), "leader-links")
    groups = connected_components(links)

    clusters = connected_components(related)
    large = clusters.groupBy("component").agg((F.count("*") + 1).alias("texts")).where(F.col("texts") > BLOCK_TEXTS)
    least = large.select(F.col("component").alias("text_key"), F.col("component").alias("cluster"), "texts")  # the text that names a cluster has no row in it
    clusters = clusters.join(large, "component").select(F.col("node").alias("text_key"), F.col("component").alias("cluster"), "texts")
    clusters = staged(clusters.union(least), "large-clusters")
    part = F.coalesce("component", "text_key").alias("part")
    members = clusters.join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").select("text_key", "cluster", "texts", part)
    within = staged(_links_in_clusters(members, texts, source, percent), "cluster-links")

    grouped = posted.join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").join(clusters.drop("texts"), "text_key", "left")
    grouped = staged(grouped.select("key", "text_key", "n_shingles", F.coalesce("cluster", part).alias("part")), "grouped-postings")
    parts = grouped.groupBy("key", "part").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    left, right = (parts.select("key", *(F.col(c).alias(f"{c}_{x}") for c in ("part", "least", "most"))) for x in "ab")
    meeting = left.join(right, "key").where(f"part_a < part_b and 100 * most_a >= {percent} * least_b and 100 * most_b >= {percent} * least_a")
    member = lambda x: grouped.select("key", F.col("part").alias(f"part_{x}"), F.col("text_key").alias(x), F.col("n_shingles").alias(f"n_{x}"))
    across = (
        meeting.select("key", "part_a", "part_b").join(member("a"), ["key", "part_a"]).join(member("b"), ["key", "part_b"])
        .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        .select("a", "b").distinct()
    )
    across = staged(_similar(staged(_agreeing(across, texts, percent, matches), "likely-pairs"), texts, source, percent), "group-links")
    more = within.union(across)
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    named = texts.join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn("part", F.coalesce("component", "text_key"))
    least = named.groupBy("part").agg(F.min("doc_id").alias("component_id"), F.sum("copies").alias("documents")).where("documents > 1")
    shared = staged(named.join(least, "part").select("text_key", "component_id"), "named-groups")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        prints.drop("signature").join(small_or_plain(shared), "text_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
    )


def without_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``documents`` with only the least doc_id of each group of near-duplicates; other rows stay as they are."""
    dropped = staged(near_duplicate_groups(documents, percent).where("not kept").select("doc_id").distinct(), "near-duplicates")
    return documents.join(small_or_plain(dropped), "doc_id", "leftanti").select(*documents.columns)
