"""Quality rules whose limits adapt to each language and source.

Every document is measured once.  Quantile sketches of the measures, kept per
language and source, give the usual value and spread of each measure there; a
document is rejected if a measure lies ``FENCE`` spreads outside the usual value.
A source with few documents in a language takes the limits of the language, and
a rare language those of the whole corpus, by merging the sketches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.executors import ship_package
from starmart.llm.quantile_sketches import bucket, merged, quantiles
from starmart.llm.staging import small_or_plain, staged
from starmart.llm.word_hashes import WHITE_SPACE, byte_codes, sequence_hashes, word_hashes

FENCE = 4.0
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents that a sketch needs before it sets limits of its own.
MIN_SKETCH = 200
#: Measures per word, each with the least spread assumed where nearly all documents agree.
MEASURES = {
    "symbols": ("n_symbols / n_words", 0.05),
    "capitals": ("n_capitals / word_chars", 0.05),
    "repetition": ("n_repeat_words / n_words", 0.1),
    "line_repetition": ("n_dup_lines / n_lines", 0.15),
    "word_length": ("word_chars / n_words", 0.6),
}

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]


def _others(kept: bytes) -> bytes:
    return bytes(b for b in range(256) if b not in kept)


_NOT_SYMBOLS = _others(b"#*$%&|<>")
_NOT_CAPITALS = _others(bytes(range(65, 91)))
_NOT_WORD_CHARS = WHITE_SPACE + bytes(range(0x80, 0xC0))  # UTF-8 continues characters with these bytes


def _repeated_words(words: np.ndarray) -> int:
    """Words inside a three-word window that occurs more than once."""
    if len(words) < 3:
        return 0
    windows = sequence_hashes(words, 3)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.isin(windows, again)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(starts)] |= starts
    return int(covered.sum())


def _count(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        data = text.as_py() or b""
        lines = [line for line in data.split(b"\n") if line.strip()]
        words = word_hashes(data, byte_codes(fold_case=False))
        rows.append((
            len(words), len(data.translate(None, _NOT_WORD_CHARS)), len(data.translate(None, _NOT_SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words), len(data.translate(None, _NOT_CAPITALS)), len(lines),
        ))
    columns = np.array(rows, np.int64).reshape(-1, len(_COUNTS)).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], _COUNTS)


def text_counts(documents: DataFrame) -> Column:
    """A struct of counts over the whole ``text``; all 0 for a null or empty one.

    Words are separated by ASCII white space.  n_dup_lines counts lines with a word
    that equal an earlier line, n_repeat_words the words in three-word windows that
    the text holds more than once.
    """
    ship_package(documents.sparkSession)
    count = F.arrow_udf(_count, ", ".join(f"{name} bigint" for name in _COUNTS))
    return count(F.col("text").cast("binary"))


def base_failed() -> Column:
    """Too few words, or mostly repetition, whatever the source."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _group(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def quality_limits(counted: DataFrame) -> DataFrame:
    """One row (_lang, _source, limits) per language and source in ``counted``, which has lang, source and the counts."""
    values = F.array(*(F.struct(F.lit(name).alias("measure"), bucket(F.expr(value)).alias("bucket")) for name, (value, _) in MEASURES.items()))
    each = counted.where(~base_failed()).select(_group("lang").alias("_lang"), _group("source").alias("_source"), F.explode(values).alias("v"))
    sketches = staged(each.groupBy("_lang", "_source", "v.measure", "v.bucket").agg(F.count("*").alias("weight")), "quality-sketches")
    shares = {"low": 0.25, "median": 0.5, "high": 0.75}
    levels = []
    for level, keys in enumerate((["_lang", "_source", "measure"], ["_lang", "measure"], ["measure"])):
        found = quantiles(merged(sketches, *keys), keys, **shares)
        if level < 2:
            found = found.where(F.col("total") >= MIN_SKETCH)
        levels.append(found.select(*keys, F.struct(*shares).alias(f"level_{level}")))
    groups = sketches.select("_lang", "_source", "measure").distinct()
    chosen = groups.join(levels[0], ["_lang", "_source", "measure"], "left").join(levels[1], ["_lang", "measure"], "left").join(levels[2], "measure", "left")
    usual = chosen.withColumn("usual", F.coalesce("level_0", "level_1", "level_2"))
    least = F.create_map(*(F.lit(x) for name, (_, spread) in MEASURES.items() for x in (name, spread)))
    reach = FENCE * F.greatest(F.col("usual.high") - F.col("usual.low"), least[F.col("measure")])
    limit = F.struct("measure", (F.col("usual.median") - reach).alias("low"), (F.col("usual.median") + reach).alias("high"))
    return usual.groupBy("_lang", "_source").agg(F.map_from_entries(F.collect_list(F.struct("measure", limit.alias("limit")))).alias("limits"))


def judge_quality(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """Add base_failed, failed_rules (the measures outside their limits) and kept to ``counted``."""
    def outside(name: str, value: Column) -> Column:
        limit = F.col("_limits")[name]
        return F.when((value < limit["low"]) | (value > limit["high"]), F.lit(name))

    rules = F.array_compact(F.array(*(outside(name, F.expr(value)) for name, (value, _) in MEASURES.items())))
    table = small_or_plain(staged(limits.withColumnRenamed("limits", "_limits"), "quality-limits"))
    return (
        counted.withColumns({"_lang": _group("lang"), "_source": _group("source")})
        .join(table, ["_lang", "_source"], "left")
        .withColumns({"base_failed": base_failed(), "failed_rules": F.when(~base_failed(), rules)})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_lang", "_source", "_limits")
    )


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (text, lang, source and any others) that pass the base and the adaptive rules.

    Null and empty texts are rejected; a null language or source is a group of its
    own.  Texts are read twice, for the limits and for the verdicts, rather than shuffled.
    """
    counts = documents.select("lang", "source", text_counts(documents).alias("c")).select("lang", "source", "c.*")
    limits = quality_limits(staged(counts, "text-counts"))
    own = documents.select(F.struct("*").alias("_row"), "lang", "source", text_counts(documents).alias("c")).select("_row", "lang", "source", "c.*")
    return judge_quality(own, limits).where("kept").select("_row.*")
