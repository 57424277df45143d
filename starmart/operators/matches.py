"""The best matches between two sets of vectors, exact without scoring every pair.

An inner product is at most the product of both lengths.  Offers are therefore
tried from the longest on, and a seeker is settled once no offer left is long
enough to enter its list.  Every task gets the longest offers.  Seekers that these
don't settle meet further slices of offers, as far as lengths call for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.ordering import dense_index
from starmart.session import checkpoint_dir, ship_python_code

c = F.col

#: Seekers and offers scored together, seekers that meet a further slice in one task, and room for rounding in lengths.
_SEEKERS, _OFFERS, _SHARE, _ROUNDING = 2048, 512, 8192, 1 + 1e-6


def best_matches(seekers: DataFrame, offers: DataFrame, wanted: int, slice_size: int = 32_768) -> DataFrame:
    """``seeker, matches``: the ``wanted`` offers with the largest inner products, best first.

    ``seekers`` holds ``seeker, vector, known`` and ``offers`` holds ``offer, vector``, with
    names as strings, no name twice and vectors of floats.  Offers listed in ``known`` are left out.
    A match is ``order`` (the inner product, negated) and ``offer``.
    """
    ship_python_code()
    checkpoint_dir(seekers.sparkSession)
    ranked = (
        dense_index(offers.withColumn("length", _length(c("vector"))), [F.desc("length"), c("offer")], "place")
        .withColumn("slice", F.floor(c("place") / slice_size)).checkpoint()
    )
    longest = ranked.where("slice = 0").select("offer", "vector", "length").toArrow()

    def meet_longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_offers = _by_length(longest)
        for batch in batches:
            for at in range(0, batch.num_rows, _SEEKERS):
                yield from _search(batch.slice(at, _SEEKERS), known_offers, wanted).to_batches()

    found = "seeker string, length double, least float, matches array<struct<order: float, offer: string>>"
    everyone = seekers.select("seeker", "vector", "known", _length(c("vector")).alias("length"), F.lit(float("-inf")).cast("float").alias("least"))
    first = everyone.mapInArrow(meet_longest, found).checkpoint()

    # The slices that can still matter, and to whom; a slice that many seekers need goes to several tasks.
    further = ranked.where("slice > 0").groupBy("slice").agg(F.max("length").alias("longest"))
    unsettled = first.join(F.broadcast(further), c("longest") * c("length") * _ROUNDING > c("least")).select("seeker", "length", "least", "slice")
    shares = unsettled.groupBy("slice").agg(F.ceil(F.count(F.lit(1)) / _SHARE).alias("shares")).checkpoint()
    if shares.isEmpty():
        return first.select("seeker", F.array_sort("matches").alias("matches"))

    def meet_slice(some: pa.Table, slice_offers: pa.Table) -> pa.Table:
        known_offers = _by_length(slice_offers)
        return pa.concat_tables(_search(batch, known_offers, wanted) for batch in some.combine_chunks().to_batches(_SEEKERS))

    asking = (
        unsettled.join(F.broadcast(shares), "slice").withColumn("share", F.pmod(F.xxhash64("seeker"), "shares"))
        .join(seekers, "seeker").select("slice", "share", "seeker", "vector", "known", "length", "least")
    )
    copies = F.explode(F.sequence(F.lit(0).cast("long"), c("shares") - 1))
    offered = ranked.join(F.broadcast(shares), "slice").select(c("slice").alias("of_slice"), copies.alias("for_share"), "offer", "vector", "length")
    more = asking.groupBy("slice", "share").cogroup(offered.groupBy("of_slice", "for_share")).applyInArrow(meet_slice, found)
    return first.unionByName(more).groupBy("seeker").agg(F.slice(F.array_sort(F.flatten(F.collect_list("matches"))), 1, wanted).alias("matches"))


def _length(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def _vectors(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _by_length(offers: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Names, vectors and lengths of offers, longest first."""
    offers = offers.sort_by([("length", "descending"), ("offer", "ascending")]).combine_chunks()
    names, vectors, lengths = (offers[name].combine_chunks() for name in ("offer", "vector", "length"))
    return names, _vectors(vectors, len(names)), lengths.to_numpy()


def _single_precision(tastes: np.ndarray, traits: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, rounded as ``ALSModel.recommendForAllUsers`` gives them: eight sums side by side."""
    sums = np.zeros((len(tastes), 8), np.float32)
    for at in range(0, tastes.shape[1], 8):
        terms = tastes[:, at : at + 8] * traits[:, at : at + 8]
        sums[:, : terms.shape[1]] += terms
    return sums.cumsum(axis=1)[:, -1]


def _search(seekers: pa.RecordBatch, offers: tuple[pa.Array, np.ndarray, np.ndarray], wanted: int) -> pa.Table:
    """The best of ``offers`` for each seeker among those that score above its ``least``."""
    names, traits, lengths = offers
    tastes = _vectors(seekers["vector"], seekers.num_rows)
    reach = seekers["length"].to_numpy() * _ROUNDING
    best = np.repeat(seekers["least"].to_numpy()[:, None], wanted, axis=1)
    chosen = np.full(best.shape, -1)

    places = pc.fill_null(pc.index_in(seekers["known"].flatten(), value_set=names), -1).to_numpy()
    order = np.argsort(places)
    places, holders = places[order], pc.list_parent_indices(seekers["known"]).to_numpy()[order]

    for at in range(0, len(names), _OFFERS):
        rows = np.flatnonzero(reach * lengths[at] > best.min(axis=1))
        if not len(rows):
            break
        scores = (tastes[rows] @ traits[at : at + _OFFERS].T).astype(np.float32)
        line = np.full(len(best), -1)
        line[rows] = np.arange(len(rows))
        held = slice(*np.searchsorted(places, [at, at + _OFFERS]))
        lines, columns = line[holders[held]], places[held] - at
        scores[lines[lines >= 0], columns[lines >= 0]] = -np.inf

        better = scores.max(axis=1) > best[rows].min(axis=1)
        rows = rows[better]
        both = np.hstack([best[rows], scores[better]])
        top = np.argpartition(-both, wanted - 1, axis=1)[:, :wanted]
        best[rows] = np.take_along_axis(both, top, axis=1)
        chosen[rows] = np.where(top < wanted, np.take_along_axis(chosen[rows], np.minimum(top, wanted - 1), axis=1), at + top - wanted)

    real = (chosen >= 0) & (best > -np.inf)
    scores = _single_precision(tastes[np.nonzero(real)[0]], traits[chosen[real]])
    matches = pa.StructArray.from_arrays([pa.array(-scores), names.take(pa.array(chosen[real]))], ["order", "offer"])
    ends = np.concatenate([[0], real.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.table({
        "seeker": seekers["seeker"], "length": seekers["length"], "least": pa.array(best.min(axis=1)),
        "matches": pa.ListArray.from_arrays(pa.array(ends), matches),
    })
