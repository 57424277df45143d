"""Rank all documents for each of a set of texts by the words they share (BM25 in whole numbers).

Documents are indexed in segments of bounded size, each with its own inverted lists.
Before a search, every segment gets the impact of each query term on each of its
documents.  For pairs of terms it also gets the joint maximum: the most that both
add to one document that holds them.  A search adds up these bounds instead of the
terms' own maxima.  Terms whose bounds together stay below the score of the last
ranked document can't bring a new one, so their lists are only looked up for
documents that other terms found (MaxScore).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.executors import map_batches
from starmart.llm.staging import staged
from starmart.llm.word_hashes import NOT_ALPHANUMERIC, byte_codes, word_hashes

#: A segment is closed once it has this many words, which bounds a task's memory.
SEGMENT_WORDS = 1 << 20
#: Queries are searched in blocks of about this many terms; each block reads the index again.
BLOCK_TERMS = 1 << 20

_NO_KEY = -(2**63)  # stands for a null key, which sorts first


def _terms(text: bytes | None) -> np.ndarray:
    return word_hashes(text, byte_codes(NOT_ALPHANUMERIC)).view(np.int64)


def _packed(*arrays: np.ndarray) -> pa.RecordBatch:
    """One row with the numbers of each array in a binary column, which Spark carries as they are."""
    return pa.RecordBatch.from_arrays([pa.array([array.astype(np.int64 if array.dtype.itemsize == 8 else np.int32).tobytes()]) for array in arrays], list(map(str, range(len(arrays)))))


def _unpacked(batches, *kinds: type) -> Iterator[list[np.ndarray]]:
    """The arrays of each row."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield [np.frombuffer(value.as_buffer(), kind) for value, kind in zip(row, kinds)]


def _segments(df: DataFrame, label: str) -> DataFrame:
    """``df`` written in row groups of few segments, since Spark reads as many at once."""
    return staged(df, label, {"parquet.block.size": 1 << 24, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1})


def _segment(keys: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
    """The inverted lists of some documents, by term and then by place in ``keys``."""
    lengths = np.array([len(t) for t in texts], np.int32)
    words, places = np.concatenate(texts), np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    order = np.argsort(words, kind="stable")
    words, places = words[order], places[order]
    starts = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (places[1:] != places[:-1])])
    counts = np.diff(starts, append=len(words)).astype(np.int32)
    words, places = words[starts], places[starts]
    ends = np.r_[np.flatnonzero(words[1:] != words[:-1]) + 1, len(words)].astype(np.int32)
    lists = _packed(np.array(keys, np.int64), lengths, words[ends - 1], ends, places, counts)
    return lists.append_column("words", pa.array([int(lengths.sum())]))


def index_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index of all whole texts, one row per segment.

    A term is a run of letters, digits and non-ASCII characters, in lower case for A-Z.
    Documents without terms, null or empty ones among them, are not indexed.
    """
    def build(batches):
        keys, texts, words = [], [], 0
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = _terms(value.as_py())
                if len(terms):
                    keys.append(name)
                    texts.append(terms)
                    words += len(terms)
                if words >= SEGMENT_WORDS:
                    yield _segment(keys, texts)
                    keys, texts, words = [], [], 0
        if keys:
            yield _segment(keys, texts)

    rows = documents.select(F.coalesce(F.col(key).cast("bigint"), F.lit(_NO_KEY)), F.col(text).cast("binary"))
    return _segments(map_batches(rows, build, "keys binary, lengths binary, terms binary, ends binary, places binary, counts binary, words bigint"), "text-index")


def _query_blocks(queries: DataFrame) -> Iterator[list]:
    """Rows of (number, terms) in blocks; texts stay on the executors."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append((row.number, np.array(row.terms)))
        size += len(row.terms)
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted terms occurs."""
    def count(batches):
        total = np.zeros(len(terms), np.int64)
        for held, ends in _unpacked(batches, np.int64, np.int32):
            _, here, there = np.intersect1d(terms, held, assume_unique=True, return_indices=True)
            total[here] += np.diff(ends, prepend=0)[there]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": used, "documents": total[used]})

    found = np.zeros(len(terms), np.int64)
    counted = map_batches(index.select("terms", "ends"), count, "term bigint, documents bigint")
    for row in counted.groupBy("term").agg(F.sum("documents").alias("documents")).toLocalIterator():
        found[row.term] = row.documents
    return found


def _joined_lists(index: DataFrame, terms: np.ndarray, weights: np.ndarray, pairs: np.ndarray, n: int, words: int, top: int) -> DataFrame:
    """For every segment the impacts of the terms, and bounds for terms and then for pairs.

    ``best`` is the most that a term, or both terms of a pair in one document, add.
    ``sure`` is what they add to at least ``top`` documents, 0 if they occur in fewer.
    """
    def last_of(impacts):
        return np.partition(impacts, -top)[-top] if len(impacts) >= top else 0

    def join(batches):
        for keys, lengths, held, ends, places, counts in _unpacked(batches, np.int64, np.int32, np.int64, np.int32, np.int32, np.int32):
            _, here, there = np.intersect1d(terms, held, assume_unique=True, return_indices=True)
            first, last = np.r_[0, ends][there], ends[there]
            size = np.zeros(len(terms), np.int64)
            size[here] = last - first
            stops = np.cumsum(size)
            taken = np.repeat(first - (stops - size)[here], last - first) + np.arange(stops[-1])
            places, tf = places[taken], counts[taken].astype(np.int64)
            m = 50 + 50 * lengths.astype(np.int64) * n // words
            impacts = np.repeat(weights, size) * (1_000_000_000 * tf // (1000 * tf + 20 * m[places]))
            best, sure = np.zeros((2, len(terms) + len(pairs)), np.int64)
            for term in here:
                own = impacts[stops[term] - size[term] : stops[term]]
                best[term], sure[term] = own.max(), last_of(own)
            score, loaded = np.zeros(len(keys), np.int64), None
            for k in np.flatnonzero((size[pairs] > 0).all(axis=1)):  # pairs are sorted by their first term
                a, b = (slice(stops[t] - size[t], stops[t]) for t in pairs[k])
                if loaded != a:
                    score[:] = 0
                    score[places[a]], loaded = impacts[a], a
                other = score[places[b]]
                both = (other + impacts[b])[other > 0]
                if len(both):
                    best[len(terms) + k], sure[len(terms) + k] = both.max(), last_of(both)
            yield _packed(keys, stops, places, impacts, best, sure)

    return _segments(map_batches(index.drop("words"), join, "keys binary, stops binary, places binary, impacts binary, best binary, sure binary"), "joined-lists")


def _reached(lists: DataFrame, size: int) -> np.ndarray:
    """The largest ``sure`` of all segments for each term and pair."""
    def largest(batches):
        total = reduce(np.maximum, (sure for (sure,) in _unpacked(batches, np.int64)), np.zeros(size, np.int64))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": used, "score": total[used]})

    found = np.zeros(size, np.int64)
    for row in map_batches(lists.select("sure"), largest, "at bigint, score bigint").groupBy("at").agg(F.max("score").alias("score")).toLocalIterator():
        found[row["at"]] = row.score
    return found


def rank_segment(units: list, stops, places, impacts, best, n_terms: int, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of a segment's documents that score at least ``least`` (at least 1).

    ``units`` are pairs of terms with the number of the pair, or single terms with none.
    """
    def bound(unit):
        a, b, pair = unit
        return best[a] if b is None else max(best[a], best[b], best[n_terms + pair])

    units = sorted((int(bound(unit)), k) + unit[:2] for k, unit in enumerate(units))
    reach = np.cumsum([unit[0] for unit in units])
    if not len(reach) or reach[-1] < least:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    lists = lambda unit: [(places[s], impacts[s]) for t in unit[2:] if t is not None for s in [slice(stops[t - 1] if t else 0, stops[t])]]
    looked_up = int(np.searchsorted(reach, least))  # these units alone can't reach ``least``
    scores = np.zeros(size, np.int64)
    for unit in units[looked_up:]:
        for at, impact in lists(unit):
            scores[at] += impact
    alive = np.flatnonzero(scores)
    for k in range(looked_up - 1, -1, -1):
        alive = alive[scores[alive] + reach[k] >= least]
        for at, impact in lists(units[k]):
            if len(at):
                found = np.minimum(np.searchsorted(at, alive), len(at) - 1)
                scores[alive] += np.where(at[found] == alive, impact[found], 0)
    alive = alive[scores[alive] >= least]
    return alive, scores[alive]


def _search_block(index: DataFrame, block: list, n: int, words: int, top: int) -> DataFrame:
    terms = np.unique(np.concatenate([own for _, own in block]))
    frequencies = _frequencies(index, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in frequencies])
    # Terms about as frequent as each other form a pair.
    ordered = [sorted((t for t in np.searchsorted(terms, own).tolist() if frequencies[t] and weights[t]), key=lambda t: (-frequencies[t], t)) for _, own in block]
    couples = [[tuple(sorted(own[k : k + 2])) for k in range(0, len(own) - 1, 2)] for own in ordered]
    numbers = {pair: k for k, pair in enumerate(sorted({pair for own in couples for pair in own}))}
    pairs = np.array(list(numbers), np.int64).reshape(-1, 2)
    lists = _joined_lists(index, terms, weights, pairs, n, words, top)

    sure = _reached(lists, len(terms) + len(pairs))
    plans = []
    for (number, _), own, joined in zip(block, ordered, couples):
        units = [(a, b, numbers[a, b]) for a, b in joined] + [(t, None, None) for t in own[len(joined) * 2 :]]
        least = max([1, *(int(sure[t]) for t in own), *(int(sure[len(terms) + k]) for _, b, k in units if b is not None)])
        plans.append((number, units, least))

    def search(batches):
        none = np.empty(0, np.int64)
        ranked = {number: (none, none, least) for number, _, least in plans}
        for keys, stops, places, impacts, best in _unpacked(batches, np.int64, np.int64, np.int32, np.int64, np.int64):
            for number, units, _ in plans:
                held, scores, least = ranked[number]
                found, more = rank_segment(units, stops, places, impacts, best, len(terms), len(keys), least)
                if len(found):
                    held, scores = np.r_[held, keys[found]], np.r_[scores, more]
                    order = np.lexsort((held, -scores))[:top]
                    held, scores = held[order], scores[order]
                    ranked[number] = held, scores, max(least, int(scores[-1])) if len(scores) == top else least
        for number, (held, scores, _) in ranked.items():
            yield pa.RecordBatch.from_pydict({"number": np.full(len(held), number, np.int64), "key": held, "score": scores})

    return map_batches(lists.select("keys", "stops", "places", "impacts", "best"), search, "number bigint, key bigint, score bigint")


def search(index: DataFrame, queries: DataFrame, key: str, text: str = "text", top: int = 50) -> DataFrame:
    """The ``top`` documents for every row of ``queries``: its ``key``, ``rank``, ``doc_id`` and ``score``.

    Only documents that score above 0 are ranked; equal scores by ascending doc_id, a null
    one first.  Rows without terms get no documents.  Repeated query rows are ranked each
    on its own, repeated documents are ranked each.
    """
    def encode(batches):
        for batch in batches:
            terms = pa.array([np.unique(_terms(value.as_py())) for value in batch.column(2)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), terms], ["number", "name", "terms"])

    rows = queries.select(F.monotonically_increasing_id().alias("number"), F.col(key).alias("name"), F.col(text).cast("binary"))
    encoded = staged(map_batches(rows, encode, f"number bigint, name {queries.schema[key].dataType.simpleString()}, terms array<bigint>"), "query-terms")
    size = index.select(F.sum(F.octet_length("keys") / 8).cast("bigint").alias("n"), F.sum("words").alias("words")).first()
    found = [_search_block(index, block, size.n, size.words, top) for block in _query_blocks(encoded.where(F.size("terms") > 0)) if size.n]
    if not found:
        found = [encoded.select("number", F.lit(0).cast("bigint").alias("key"), F.lit(0).cast("bigint").alias("score")).limit(0)]
    order = Window.partitionBy("number").orderBy(F.desc("score"), "key")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    named = ranked.join(encoded.select("number", "name"), "number")
    return named.select(F.col("name").alias(key), "rank", F.nullif("key", F.lit(_NO_KEY)).alias("doc_id"), "score")
