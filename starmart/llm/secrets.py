"""Find secrets in whole texts with native column expressions, and link credentials given in parts.

Strong patterns (assignments, access key ids, long hexadecimal strings) are
reported wherever they stand.  Weak candidates - a login name, an endpoint, a
random-looking string - mean little alone.  They are reported only when their
complement lies within ``SCOPE`` characters: a secret with an identifier or an
endpoint.  This interval join runs inside each row over its sorted parts, so no
text is shuffled and a document with many parts costs in proportion to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE = 200
#: kind: (pattern, the group that must be long enough, its least length)
STRONG = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
WEAK = {
    "identifier": (r"""(?i:client_?id|user_?name|user|login|account|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""", 1, 3),
    "endpoint": (r"""(?:https?|jdbc|postgres|mysql|mongodb|redis)(?::[a-z]+)?://[^\x00-\x20"'<>]+""", 0, 12),
    "random": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]{0,60}[0-9])(?=[a-z0-9+/]{0,60}[A-Z])(?=[A-Z0-9+/]{0,60}[a-z])[A-Za-z0-9+/]{24,}", 0, 24),
}
_SECRETS = ("assign", "hex", "random")
_KINDS = [*STRONG, *WEAK]
#: Parts of one kind do not overlap, which bounds how many lie within the scope of another.
_NEIGHBOURS = sum(SCOPE // least + 2 for _, _, least in (STRONG | WEAK).values())
_SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of ``pattern`` from the left, as spans in characters; too short ones are dropped afterwards."""
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    state = f"struct<at:bigint,spans:{_SPANS}>"
    long_enough = lambda match: F.length(F.regexp_extract(match, pattern, group) if group else match) >= least

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(_KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(long_enough(part["match"]), F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans")).cast(state)

    parts = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPANS).alias("spans")).cast(state)
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda done: done["spans"])).otherwise(F.array().cast(_SPANS))


def _near(parts: Column, place: Column, span: Column, kinds: tuple[str, ...]) -> Column:
    around = F.slice(parts, F.greatest(place - _NEIGHBOURS + 1, F.lit(1)), F.lit(2 * _NEIGHBOURS))
    return F.exists(around, lambda other: other["kind"].isin(*kinds) & (other["start"] < span["end"] + SCOPE) & (other["end"] > span["start"] - SCOPE))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of spans (start, rank, end, kind) sorted by start, to every row.

    start and end count characters of ``text``, end excluded.  Null and empty texts
    have no spans.  A weak span that overlaps a strong one is left out.  A column
    named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.withColumns({f"_{kind}": _spans(text, kind, *rule) for kind, rule in (STRONG | WEAK).items()})
    strong = F.concat(*(F.col(f"_{kind}") for kind in STRONG))
    weak = F.concat(*(F.col(f"_{kind}") for kind in WEAK))
    parts = F.array_sort(F.concat(strong, weak))
    identifiers = tuple(kind for kind in _KINDS if kind not in _SECRETS)

    def reported(span: Column, place: Column) -> Column:
        complement = F.when(span["kind"].isin(*_SECRETS), _near(F.col("_parts"), place, span, identifiers)).otherwise(_near(F.col("_parts"), place, span, _SECRETS))
        covered = F.exists("_strong", lambda other: (other["start"] < span["end"]) & (other["end"] > span["start"]))
        return span["kind"].isin(*STRONG) | (complement & ~covered)

    found = found.withColumns({"_strong": strong, "_parts": parts})
    linked = F.when(F.size(weak) == 0, F.col("_parts")).otherwise(F.filter("_parts", reported))
    return found.withColumn("secrets", linked).drop("_strong", "_parts", *(f"_{kind}" for kind in _KINDS))


def without_secrets(documents: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; overlapping secrets share one."""
    state = "struct<at:bigint,parts:array<string>>"

    def cut(done: Column, span: Column) -> Column:
        between = F.col("text").substr((done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        apart = F.concat(done["parts"], F.array(between, F.lit(mask)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], apart).otherwise(done["parts"]).alias("parts")).cast(state)

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts")).cast(state)
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.expr("text").substr((done["at"] + 1).cast("int"), F.length("text")))
    cleaned = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, cut, rest)).otherwise(F.col("text"))
    rows = find_secrets(documents.select(F.struct("*").alias("_row"), "text")).withColumn("text", cleaned)
    return rows.select(*(F.col(name) if name == "text" else F.col(f"_row.`{name}`") for name in documents.columns))
