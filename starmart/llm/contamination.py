"""Find benchmark passages in documents: a prefix-filtered set join with exact verification.

Each benchmark item is cut into windows of ``WINDOW_WORDS`` words (a shorter item
is one window).  A document contains a window only if it contains every shingle
of it, so one shingle per window is the whole necessary prefix; the rarest over
all documents is taken.  A document position that holds this shingle fixes where
the window would start; windows that would not fit in the document are dropped,
and the others are compared word by word.

The benchmark is a stated query set: its items go to the executors in blocks of
at most ``BLOCK_WORDS`` words, and every block is searched in all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.executors import map_batches, ship_package
from starmart.llm.word_hashes import NOT_ALPHANUMERIC, byte_codes, sequence_hashes, word_hashes

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_WORDS = 2_000_000

_PAIRS_AT_ONCE = 1 << 16
_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def _words(text: bytes | None) -> np.ndarray:
    return word_hashes(text, byte_codes(NOT_ALPHANUMERIC))


class _Windows:
    """The distinct windows of one block of items that have ``length`` words."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], length: int):
        self.length = length
        self.shingle = min(SHINGLE_WORDS, length)
        rows, owners = [], []
        for item_id, words in items:
            if min(len(words), WINDOW_WORDS) == length:
                rows.append(np.lib.stride_tricks.sliding_window_view(words, length))
                owners += [item_id] * (len(words) - length + 1)
        self.words, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        order = np.argsort(which.reshape(-1), kind="stable")
        self.owner_ids = [owners[k] for k in order]
        self.owner_from = np.searchsorted(which.reshape(-1)[order], np.arange(len(self.words) + 1))
        self.shingles = sequence_hashes(self.words.T, self.shingle).T
        self.vocabulary = np.unique(self.shingles)
        self.filter = _bit_filter(self.vocabulary)

    def find_in(self, words: np.ndarray, vocabulary: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``words`` that hold a shingle of ``vocabulary``, and which one."""
        if len(words) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        hashes = sequence_hashes(words, self.shingle)
        at = np.flatnonzero(bits[hashes >> np.uint64(44)])
        which = np.minimum(np.searchsorted(vocabulary, hashes[at]), len(vocabulary) - 1)
        exact = vocabulary[which] == hashes[at]
        return at[exact], which[exact]

    def choose_prefixes(self, holders: dict[int, int]) -> None:
        """Keep for each window its rarest shingle and that shingle's place in the window."""
        counts = np.array([holders.get(int(h), 0) for h in self.vocabulary.view(np.int64)])
        self.place = np.argmin(counts[np.searchsorted(self.vocabulary, self.shingles)], axis=1)
        prefix = self.shingles[np.arange(len(self.words)), self.place]
        self.by_prefix = np.argsort(prefix, kind="stable")
        self.prefixes, starts = np.unique(prefix[self.by_prefix], return_index=True)
        self.prefix_from = np.append(starts, len(prefix))
        self.prefix_filter = _bit_filter(self.prefixes)

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(start in ``words``, window) of every exact occurrence, in bounded parts."""
        at, which = self.find_in(words, self.prefixes, self.prefix_filter)
        many = np.diff(self.prefix_from)[which]
        upto = np.cumsum(many)
        first = 0
        while first < len(at):
            done = upto[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(upto, done + _PAIRS_AT_ONCE, side="right")))
            n = many[first:last]
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            window = self.by_prefix[np.repeat(self.prefix_from[which[first:last]], n) + offset]
            start = np.repeat(at[first:last], n) - self.place[window]
            fits = (start >= 0) & (start + self.length <= len(words))
            start, window = start[fits], window[fits]
            same = (words[start[:, None] + np.arange(self.length)] == self.words[window]).all(axis=1)
            yield start[same], window[same]
            first = last


def _bit_filter(hashes: np.ndarray) -> np.ndarray:
    bits = np.zeros(1 << 20, bool)
    bits[hashes >> np.uint64(44)] = True
    return bits


def _count_shingles(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.zeros(len(w.vocabulary), np.int64) for w in shared.value]
        for text in batch.column(0):
            words = _words(text.as_py())
            for windows, count in zip(shared.value, counts):
                count += np.bincount(windows.find_in(words, windows.vocabulary, windows.filter)[1], minlength=len(count))
        for windows, count in zip(shared.value, counts):
            seen = count > 0
            yield pa.RecordBatch.from_arrays([pa.array(windows.vocabulary[seen].view(np.int64)), pa.array(count[seen])], ["shingle", "places"])


def _search(shared):
    """A function of (text, hits, items) that adds what one block of the benchmark finds."""

    def search(texts: pa.Array, hits: pa.Array, items: pa.Array) -> pa.Array:
        found = []
        for text, known_hits, known_items in zip(texts, hits, items):
            words, names = _words(text.as_py()), set(known_items.as_py())
            edges = np.zeros(len(words) + 1, np.int64)
            for run in known_hits.as_py():
                edges[run["start"]] += 1
                edges[run["end"]] -= 1
            for windows in shared.value:
                for start, window in windows.occurrences(words):
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + windows.length, -1)
                    for w in np.unique(window):
                        names.update(windows.owner_ids[windows.owner_from[w] : windows.owner_from[w + 1]])
            turns = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False)).tolist()
            runs = [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])]
            found.append({"n_words": len(words), "hits": runs, "items": sorted(names - {None})})
        return pa.array(found, _FOUND)

    return F.arrow_udf(search, "n_words bigint, hits array<struct<start:bigint,end:bigint>>, items array<string>")


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        words = _words(row[1])
        if len(words):
            block.append((row[0], words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add n_words, hits and items to every row of ``documents``.

    ``documents`` needs ``text`` and ``benchmark`` needs ``item_id`` and ``text``.
    Words are runs of digits, letters and non-ASCII characters, with A-Z taken as
    a-z.  hits lists the runs of words, from start up to end, that lie inside an
    occurrence of a window; items lists the item_ids found, sorted as strings.
    Null or wordless texts have no words and no hits; wordless items are never
    found, items without an item_id give hits but are not listed, and repeated
    items count once.  Columns of ``documents`` named like the added ones are replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col("text").cast("binary"))
    found = F.struct(F.lit(0).cast("bigint").alias("n_words"), F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)").alias("hits"), F.expr("cast(array() as array<string>)").alias("items"))
    documents = documents.withColumn("_found", found)
    for items in _item_blocks(benchmark):
        windows = [_Windows(items, length) for length in sorted({min(len(words), WINDOW_WORDS) for _, words in items})]
        counted = map_batches(texts, partial(_count_shingles, shared=spark.sparkContext.broadcast(windows)), "shingle bigint, places bigint")
        holders = dict(map(tuple, counted.groupBy("shingle").agg(F.sum("places")).toLocalIterator())) if windows else {}
        for w in windows:
            w.choose_prefixes(holders)
        search = _search(spark.sparkContext.broadcast(windows))
        documents = documents.withColumn("_found", search(F.col("text").cast("binary"), "_found.hits", "_found.items"))
    return documents.withColumns({name: F.col(f"_found.{name}") for name in ("n_words", "hits", "items")}).drop("_found")


def without_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows that hold a benchmark passage."""
    rows = documents.select(F.struct("*").alias("_row"), "text")
    return find_contamination(rows, benchmark).where(F.size("hits") == 0).select("_row.*")
