"""Score documents with interpolated modified Kneser-Ney models and keep those as fluent as trusted text.

One model predicts words from the word before (``word_model``).  Another predicts characters,
which tells foreign matter and broken text from words that are merely rare: UTF-8 bytes fall
into ``SYMBOLS`` classes (each small letter, capitals, digits, ...), so it has at most
``SYMBOLS ** ORDER`` cells - ten megabytes - in any corpus and language.  Executors count n-grams
over all trusted text and score whole texts.  A document is kept if neither its words nor its
characters are less usual than those of trusted text in its language, as a whole and in its least
usual passages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.executors import map_batches, ship_package
from starmart.llm.kneser_ney import kneser_ney
from starmart.llm.quantile_sketches import bucket, merged, quantiles
from starmart.llm.staging import small_or_plain, staged
from starmart.llm.word_model import word_perplexities

ORDER = 4
SYMBOLS = 40
#: How far each measure, in bits, may exceed its median in the language, in distances from there to the 90th percentile.
FENCES = {"perplexity": 5.0, "spelling": 5.0, "worst": 2.5}
#: ``worst`` averages this share of a text's passages, so that it does not rise with length; a passage has so many n-grams.
WORST_SHARE, PASSAGE = 0.01, 5
#: Perplexities lie close together, so their sketches have narrow buckets.
WIDTH = 0.001
#: One in so many trusted documents sets the limits instead of training the model.
HELD_OUT = 5
#: Held-out documents a language needs for limits of its own.
MIN_TRUSTED = 100

_BYTES_AT_ONCE = 1 << 20


def _symbols() -> np.ndarray:
    """The class of each byte."""
    table = np.empty(256, np.int64)
    table[:128] = 32  # other ASCII: symbols such as # or |
    table[97:123] = np.arange(26)
    table[65:91] = 26
    table[48:58] = 27
    table[list(b" \t")] = 28
    table[list(b"\n\r\v\f")] = 29
    table[list(b".,")] = 30
    table[list(b"!?;:'\"()-")] = 31
    table[192:] = 33  # first byte of a longer character
    table[128:192] = 34 + np.arange(64) % 6  # the bytes after it
    return table


_CLASSES = _symbols()


def _grams(text: bytes) -> Iterator[np.ndarray]:
    """The numbers of all n-grams of a text, in bounded parts."""
    for at in range(0, max(0, len(text) - ORDER + 1), _BYTES_AT_ONCE):
        classes = _CLASSES[np.frombuffer(text, np.uint8)[at : at + _BYTES_AT_ONCE + ORDER - 1]]
        grams = classes[: len(classes) - ORDER + 1].copy()
        for k in range(1, ORDER):
            grams = grams * SYMBOLS + classes[k : len(classes) - ORDER + 1 + k]
        yield grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    for batch in batches:
        for text in batch.column(0):
            for grams in _grams(text.as_py() or b""):
                np.add.at(counts, grams, 1)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["gram", "n"])


def train(trusted: DataFrame) -> np.ndarray:
    """The smoothed table, from the ``text`` of all rows."""
    counted = map_batches(trusted.select(F.col("text").cast("binary")), _count, "gram bigint, n bigint")
    rows = staged(counted.groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts").toArrow()  # at most SYMBOLS ** ORDER rows
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    counts[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    return kneser_ney(counts.reshape((SYMBOLS,) * ORDER)).astype(np.float32).reshape(-1)


def _scorer(shared) -> Callable[[pa.Array], pa.Array]:
    def score(texts: pa.Array) -> pa.Array:
        table = shared.value
        mean, worst = [], []
        for text in texts:
            data = text.as_py() or b""
            total, peaks = 0.0, np.empty(0)
            most = math.ceil(WORST_SHARE * max(1, len(data) - ORDER - PASSAGE + 2))
            for grams in _grams(data):
                bits = -table[grams].astype(np.float64)
                total += float(bits.sum())
                upto = np.cumsum(bits)
                if len(upto) >= PASSAGE:
                    passages = (upto[PASSAGE - 1 :] - np.append(0.0, upto[:-PASSAGE])) / PASSAGE
                    peaks = np.append(peaks, passages)
                    peaks = np.partition(peaks, -most)[-most:] if len(peaks) > most else peaks
            scored = len(data) >= ORDER
            mean.append(2 ** (total / (len(data) - ORDER + 1)) if scored else None)
            worst.append(2 ** float(peaks.mean()) if len(peaks) else mean[-1])
        return pa.StructArray.from_arrays([pa.array(mean, pa.float64()), pa.array(worst, pa.float64())], ["spelling", "worst"])

    return score


def _limits(scored: DataFrame, keys: list[str]) -> DataFrame:
    """For each value of ``keys`` how many texts were trusted and the highest usual value of each measure."""
    counts = [
        staged(scored.groupBy(*keys, bucket(F.log2(name), WIDTH).alias("bucket")).agg(F.count("*").alias("weight")), "perplexity-sketches")
        for name in FENCES
    ]
    found = [
        quantiles(merged(counted, *keys), keys, WIDTH, usual=0.5, high=0.9)
        .select(*keys, F.col("total").alias(f"total_{name}"), F.pow(F.lit(2.0), F.col("usual") + fence * (F.col("high") - F.col("usual"))).alias(f"{name}_limit"))
        for counted, (name, fence) in zip(counts, FENCES.items())
    ]
    return reduce(lambda left, right: left.join(right, keys), found)


def classify_fluency(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """doc_id, lang, perplexity, spelling, worst, their limits and kept for every row of ``documents`` (doc_id, text, lang).

    ``trusted_ids`` holds the doc_id of trusted documents; repeated ids count once.
    perplexity is that of the words, spelling that of the characters.  worst is the spelling of
    the least usual passages, where foreign matter such as abuse stands out of a fluent text.
    Texts without words have no perplexity and those of fewer than four bytes no spelling; neither
    are kept.  A null language is one of its own; languages with little trusted text take the
    limits of all.  Without any trusted text every other document is kept.
    """
    ship_package(documents.sparkSession)
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    trusted = staged(trusted_ids.select("doc_id").where("doc_id is not null").distinct(), "trusted-ids")
    training, judging = (staged(trusted.where(part), "trusted-ids") for part in (~held_out, held_out))
    known_good = documents.join(small_or_plain(training), "doc_id", "leftsemi")
    model = documents.sparkSession.sparkContext.broadcast(train(known_good))
    score = F.arrow_udf(_scorer(model), "spelling double, worst double")(F.col("text").cast("binary"))
    key = F.xxhash64("text").alias("key")
    spelled = documents.select("doc_id", "lang", key, score.alias("s"), F.coalesce("lang", F.lit("")).alias("_lang")).select("doc_id", "lang", "_lang", "key", "s.*")
    words = word_perplexities(documents.select(key, "text"), known_good).withColumnRenamed("word_perplexity", "perplexity")
    scored = staged(spelled.join(words, "key", "left").drop("key"), "perplexities")
    known = scored.where("perplexity is not null and spelling is not null").join(small_or_plain(judging), "doc_id", "leftsemi")
    own = _limits(known, ["_lang"]).where(F.col("total_perplexity") >= MIN_TRUSTED)
    general = _limits(known.withColumn("all", F.lit(0)), ["all"]).first()
    joined = scored.join(small_or_plain(staged(own, "fluency-limits")), "_lang", "left")
    limits = {f"{name}_limit": F.coalesce(f"{name}_limit", F.lit(general[f"{name}_limit"] if general else float("inf"))) for name in FENCES}
    kept = reduce(lambda left, right: left & right, [F.col(name) <= F.col(f"{name}_limit") for name in FENCES])
    return joined.withColumns(limits).select("doc_id", "lang", *FENCES, *limits, F.coalesce(kept, F.lit(False)).alias("kept"))
