"""The perplexity of whole texts under a modified Kneser-Ney model of word pairs.

Counts of word pairs stay on the executors, dealt over many shards.  Each text asks
every shard for the pairs that it holds and adds up the answers, so neither the counts
nor the texts ever have to fit into one place.  Only what is known of single words, and
the counts of the most common pairs, goes to every executor.

The vocabulary is closed: words beyond the ``VOCABULARY`` most frequent ones of the
training text count as one unknown word.  Case and punctuation don't count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.executors import map_batches
from starmart.llm.kneser_ney import discounts, kneser_ney
from starmart.llm.staging import staged
from starmart.llm.word_hashes import NOT_ALPHANUMERIC, byte_codes, mix, word_hashes

_WORD_BITS = 17
#: The number of a text's edge, and of every word outside the vocabulary; others follow.
_EDGE, _UNKNOWN, _FIRST = 0, 1, 2
VOCABULARY = (1 << _WORD_BITS) - _FIRST
#: Word pairs whose counts every executor gets, so that few shards are asked for them and none too often.
COMMON_PAIRS = 1 << 19

_PAIRS_AT_ONCE = 1 << 22
_TEXTS_AT_ONCE = 1 << 14
_PAIR_MASK = np.uint64((1 << 2 * _WORD_BITS) - 1)
#: An odd factor spreads the numbers of pairs evenly, and its inverse gives them back.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_GATHER = np.uint64(pow(int(_SPREAD), -1, 1 << 64))

#: Of each word: pairs that begin with it, different ones, those seen one to four times, and different ones that end with it.
_STATISTICS = ("total", "after", "once", "twice", "thrice", "four_times", "before")


class WordModel(NamedTuple):
    """What every executor knows: hashes of the vocabulary, then by word number, and common pairs."""

    vocabulary: np.ndarray
    totals: np.ndarray  # pairs that begin with a word
    left: np.ndarray  # log2 of the probability that is left for pairs not seen after it
    alone: np.ndarray  # log2 of its own probability
    discounts: np.ndarray
    common: np.ndarray
    times: np.ndarray

    def gains(self, pairs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How much likelier, in bits, pairs seen so many times are than if they had not been seen."""
        first, second = _words_of(pairs)
        unseen = self.left[first] + self.alone[second]
        return np.log2((times - self.discounts[np.minimum(times, 3)]) / self.totals[first] + 2**unseen) - unseen


def _pairs_of(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ((first.astype(np.uint64) << np.uint64(_WORD_BITS) | second.astype(np.uint64)) * _SPREAD & _PAIR_MASK).astype(np.int64)


def _words_of(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = (pairs.astype(np.uint64) * _GATHER & _PAIR_MASK).astype(np.int64)
    return both >> _WORD_BITS, both & (1 << _WORD_BITS) - 1


def _hashes(text: pa.Scalar) -> np.ndarray:
    return word_hashes(text.as_py(), byte_codes(NOT_ALPHANUMERIC))


def _look_up(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` stands in the sorted ``known``, and whether it does."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def _neighbours(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second word of all pairs, edges included, and the place of their text; a text without words has none."""
    hashes = [_hashes(text) for text in texts]
    sizes = np.array([len(some) for some in hashes], np.int64)
    at, known = _look_up(vocabulary, np.concatenate([np.empty(0, np.uint64), *hashes]))
    text = np.repeat(np.arange(len(sizes)), sizes)
    # An edge follows each text and so precedes the next one.
    words = np.full(len(at) + len(sizes) + 1, _EDGE)
    words[np.arange(len(at)) + text + 1] = np.where(known, at + _FIRST, _UNKNOWN)
    text, first, second = np.repeat(np.arange(len(sizes)), sizes + 1), words[:-1], words[1:]
    real = (first != _EDGE) | (second != _EDGE)
    return first[real], second[real], text[real]


def _bounds(shards: int) -> np.ndarray:
    """Where each shard's pairs begin, and the end."""
    return np.arange(shards + 1) * -(-(int(_PAIR_MASK) + 1) // shards)


def _dealt(pairs: np.ndarray, shards: int, name: str, values: np.ndarray) -> dict[str, pa.Array]:
    """One row per shard with its part of the sorted ``pairs`` and of the values beside them."""
    bounds = _bounds(shards)
    cuts = np.searchsorted(pairs, bounds)
    places = pairs - np.repeat(bounds[:-1], np.diff(cuts))
    lists = lambda flat: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(flat))
    return {"shard": pa.array(np.arange(shards), pa.int32()), "places": lists(places.astype(np.int32)), name: lists(values)}


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, times = np.unique(np.concatenate([np.empty(0, np.uint64), *map(_hashes, batch.column(0))]), return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": times})


def _count_pairs(shared, shards: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            pairs, times = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_pydict(_dealt(pairs, shards, "times", times.astype(np.int32)))

        for batch in batches:
            first, second, _ = _neighbours(batch.column(0), shared.value)
            held.append(_pairs_of(first, second))
            if sum(map(len, held)) >= _PAIRS_AT_ONCE:
                yield counted()
        if held:
            yield counted()

    return count


def _add_up(counts: pa.Table) -> pa.Table:
    """The counts of one shard in one row."""
    places, at = np.unique(_flat(counts["places"]), return_inverse=True)
    times = np.zeros(len(places), np.int64)
    np.add.at(times, at, _flat(counts["times"]))
    return pa.table({"shard": counts["shard"][:1], "places": pa.array([places], pa.list_(pa.int32())), "times": pa.array([times], pa.list_(pa.int32()))})


def _shards_in(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs and their counts, shard by shard."""
    for batch in batches:
        for shard, places, times in zip(*(batch.column(name) for name in ("shard", "places", "times"))):
            yield places.values.to_numpy() + _bounds(shards)[shard.as_py()], times.values.to_numpy()


def _describe(shards: int) -> Callable:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(_STATISTICS), 1 << _WORD_BITS), np.int64)
        count = lambda words: np.bincount(words, minlength=found.shape[1])
        for pairs, times in _shards_in(batches, shards):
            first, second = _words_of(pairs)
            np.add.at(found[0], first, times)
            found[1:] += [count(first), *(count(first[times == k]) for k in range(1, 5)), count(second)]
        used = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_pydict({"word": used} | {name: some[used] for name, some in zip(_STATISTICS, found)})

    return describe


def _most_common(shards: int) -> Callable:
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, times in _shards_in(batches, shards):
            top = np.argsort(-times, kind="stable")[: COMMON_PAIRS // shards]
            yield pa.RecordBatch.from_pydict({"pair": pairs[top], "times": times[top]})

    return pick


def _train(texts: DataFrame, shards: int) -> tuple[WordModel, DataFrame]:
    """The model, and the counts of all pairs with one row per shard."""
    spark = texts.sparkSession
    texts = texts.select(F.col("text").cast("binary"))
    words = map_batches(texts, _count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = words.orderBy(F.desc("n"), "word").limit(VOCABULARY).select("word").toArrow()
    vocabulary = np.sort(frequent["word"].to_numpy().view(np.uint64))

    counted = map_batches(texts, _count_pairs(spark.sparkContext.broadcast(vocabulary), shards), "shard int, places array<int>, times array<int>")
    counts = staged(counted.groupBy("shard").applyInArrow(_add_up, "shard int, places array<int>, times array<int>"), "pair-counts")
    described = map_batches(counts, _describe(shards), ", ".join(f"{name} bigint" for name in ("word", *_STATISTICS)))
    rows = described.groupBy("word").agg(*(F.sum(name).alias(name) for name in _STATISTICS)).toArrow()  # one row per word of the vocabulary
    found = {name: np.zeros(len(vocabulary) + _FIRST, np.int64) for name in _STATISTICS}
    for name, values in found.items():
        values[rows["word"].to_numpy()] = rows[name].to_numpy()
    common = map_batches(counts, _most_common(shards), "pair bigint, times int").orderBy("pair").toArrow()  # at most COMMON_PAIRS rows

    once, twice = found["once"], found["twice"]
    taken = discounts(*(int(found[name].sum()) for name in ("once", "twice", "thrice", "four_times")))
    freed = taken[1] * once + taken[2] * twice + taken[3] * (found["after"] - once - twice)
    left = np.log2(np.where(found["total"] > 0, freed / np.maximum(found["total"], 1), 1.0))
    return WordModel(vocabulary, found["total"], left, kneser_ney(found["before"]), taken, common["pair"].to_numpy(), common["times"].to_numpy()), counts


_ASKED = "shard int, places array<int>, texts array<smallint>, part bigint, keys array<bigint>, bits array<double>, words array<int>"
_ANSWERED = "part bigint, texts array<smallint>, gains array<float>, keys array<bigint>, bits array<double>, words array<int>"


def _ask(shared, shards: int) -> Callable:
    """Score what the model knows here; the row of each shard asks it for the other pairs of a batch of texts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(at, _TEXTS_AT_ONCE)
                first, second, text = _neighbours(batch.column("text"), model.vocabulary)
                pairs = _pairs_of(first, second)
                bits = model.left[first] + model.alone[second]
                place, common = _look_up(model.common, pairs)
                bits[common] += model.gains(pairs[common], model.times[place[common]])
                order = np.flatnonzero(~common)
                order = order[np.argsort(pairs[order])]
                keys = batch.column("key").to_numpy()
                # A repeated task must name the batch as before.
                part = int(mix(keys.view(np.uint64)).sum().view(np.int64))
                own = lambda values: pa.array([values if shard == part % shards else None for shard in range(shards)])
                yield pa.RecordBatch.from_pydict(
                    _dealt(pairs[order], shards, "texts", text[order].astype(np.int16)) | {
                        "part": pa.array([part] * shards, pa.int64()), "keys": own(keys),
                        "bits": own(np.bincount(text, bits, len(keys))), "words": own(np.bincount(text, minlength=len(keys)).astype(np.int32)),
                    }
                )

    return ask


def _answer(shared, shards: int) -> Callable:
    def answer(counts: pa.Table, asked: pa.Table) -> pa.Table:
        texts, gains = [], []
        known = _flat(counts["places"]) if len(counts) else np.empty(0, np.int32)
        times = _flat(counts["times"]) if len(counts) else known
        for shard, places, rows in zip(*(asked[name] for name in ("shard", "places", "texts"))):
            places, rows = places.values.to_numpy(), rows.values.to_numpy()
            at, hit = _look_up(known, places)
            gained = np.bincount(rows[hit], shared.value.gains(places[hit] + _bounds(shards)[shard.as_py()], times[at[hit]]))
            texts.append(np.flatnonzero(gained).astype(np.int16))
            gains.append(gained[texts[-1]].astype(np.float32))
        answers = {"part": asked["part"], "texts": pa.array(texts, pa.list_(pa.int16())), "gains": pa.array(gains, pa.list_(pa.float32()))}
        return pa.table(answers | {name: asked[name] for name in ("keys", "bits", "words")})

    return answer


def _total(answers: pa.Table) -> pa.Table:
    """Add up what the shards answered to one batch of texts."""
    own = answers.filter(answers["keys"].is_valid())
    bits = _flat(own["bits"]).copy()
    np.add.at(bits, _flat(answers["texts"]), _flat(answers["gains"]))
    return pa.table({"key": _flat(own["keys"]), "bits": bits, "words": _flat(own["words"])})


def word_perplexities(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """``key, word_perplexity`` of every different ``key`` in ``texts`` (key, text), by a model of the ``text`` of ``trusted``.

    ``key`` is a bigint, not null and equal for equal texts only.  A text without words has no perplexity.
    """
    spark = texts.sparkSession
    shards = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    model, counts = _train(trusted, shards)
    shared = spark.sparkContext.broadcast(model)
    asked = map_batches(texts.select("key", F.col("text").cast("binary").alias("text")), _ask(shared, shards), _ASKED)
    answered = counts.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(_answer(shared, shards), _ANSWERED)
    scored = answered.groupBy("part").applyInArrow(_total, "key bigint, bits double, words int")
    # Equal texts add the same bits and words each, so their quotient stays.
    return scored.groupBy("key").agg(F.pow(F.lit(2.0), -F.sum("bits") / F.nullif(F.sum("words"), F.lit(0))).alias("word_perplexity"))
