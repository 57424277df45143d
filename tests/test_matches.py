"""Best matches against scoring every pair, for made-up vectors."""

import numpy as np
import pyarrow as pa
import pytest

from starmart.operators import matches


@pytest.mark.parametrize("slice_size", [32_768, 150])
def test_best_matches_equal_those_of_all_pairs(spark, slice_size, monkeypatch):
    monkeypatch.setattr(matches, "_OFFERS", 64)
    monkeypatch.setattr(matches, "_SHARE", 20)
    pick = np.random.default_rng(3)
    offers = (pick.normal(size=(700, 6)) * pick.pareto(1.5, size=(700, 1))).astype(np.float32)
    seekers = pick.normal(size=(90, 6)).astype(np.float32)
    known = [set(pick.choice(700, size, replace=False).tolist()) for size in [0, 1, 696, 700] + [30] * 86]
    for k in range(4, 40):  # what suits them best is known already
        known[k] |= set(np.argsort(-(offers @ seekers[k]))[:200].tolist())
    found = matches.best_matches(
        spark.createDataFrame([(f"s{k}", seekers[k].tolist(), [f"o{o}" for o in known[k]]) for k in range(90)], "seeker string, vector array<float>, known array<string>"),
        spark.createDataFrame([(f"o{k}", offers[k].tolist()) for k in range(700)], "offer string, vector array<float>"),
        5, slice_size,
    ).collect()
    assert len(found) == 90
    for row in found:
        k = int(row.seeker[1:])
        scores = offers.astype(float) @ seekers[k].astype(float)
        best = sorted(set(range(700)) - known[k], key=lambda o: -scores[o])[:5]
        assert [m.offer for m in row.matches] == [f"o{o}" for o in best]
        assert np.allclose([-m.order for m in row.matches], scores[best], rtol=1e-6)


def test_offers_too_short_to_matter_are_not_scored():
    class Read:
        upto = 0

        def __getitem__(self, rows):
            self.upto = max(self.upto, np.arange(50_000)[rows].max() + 1)
            return vectors[rows]

    pick = np.random.default_rng(5)
    vectors = pick.normal(size=(50_000, 6)) / np.arange(1, 50_001)[:, None] ** 0.5
    lengths = np.linalg.norm(vectors, axis=1)
    longest_first = np.argsort(-lengths)
    vectors, lengths, read = vectors[longest_first], lengths[longest_first], Read()
    tastes = pick.normal(size=(100, 6)).astype(np.float32)
    seekers = pa.record_batch({
        "seeker": [f"s{k}" for k in range(100)], "vector": pa.array(tastes.tolist(), pa.list_(pa.float32())), "known": pa.array([[]] * 100, pa.list_(pa.string())),
        "length": np.linalg.norm(tastes.astype(float), axis=1), "least": np.full(100, -np.inf, np.float32),
    })
    found = matches._search(seekers, (pa.array([f"o{k}" for k in range(50_000)]), read, lengths), 10)
    best = -np.sort(-(tastes.astype(float) @ vectors.T), axis=1)[:, :10]
    assert np.allclose([sorted(-m["order"] for m in row)[::-1] for row in found["matches"].to_pylist()], best, rtol=1e-6)
    assert read.upto < 5_000
