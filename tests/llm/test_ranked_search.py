"""Ranked search against a plain ranking of all documents, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from starmart.llm import ranked_search
from starmart.llm.ranked_search import index_documents, rank_segment, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " \n!! ", "w1", "W1 w1", "É é w2,w3", "w0 " * 40_000, "w5 w6"]


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(documents, item, top):
    held = [(key, Counter(terms(text))) for key, text in documents if terms(text)]
    n, words = len(held), sum(sum(c.values()) for _, c in held)
    found = []
    for key, counts in held:
        m = 50 + 50 * sum(counts.values()) * n // words
        score = 0
        for term in set(terms(item)) & set(counts):
            df = sum(term in c for _, c in held)
            score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * counts[term] // (1000 * counts[term] + 20 * m))
        if score:
            found.append((-score, key))
    return [(rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(found)[:top])]


@pytest.mark.parametrize("segment_words,block_terms", [(1 << 20, 1 << 20), (150, 6)])
def test_search_equals_plain_ranking(spark, monkeypatch, segment_words, block_terms):
    monkeypatch.setattr(ranked_search, "SEGMENT_WORDS", segment_words)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    pick = random.Random(5)
    prose = lambda size: " ".join(f"w{min(pick.randrange(1, 60), pick.randrange(1, 60))}" for _ in range(size))
    texts = ODD + [prose(pick.randrange(1, 60)) for _ in range(120)]
    texts += texts[-9:]  # equal texts tie
    documents = list(enumerate(texts))
    items = [("a", prose(12)), ("b", "W1 w2"), ("c", None), ("d", "unheard of"), (None, prose(5)), ("e", "w0"), ("f", "...")]
    # The extra columns have names that the search uses inside.
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in documents], "doc_id int, text string, number int, terms string")
    queries = spark.createDataFrame([(k, t, 1) for k, t in items], "item string, text string, score int")
    found = search(index_documents(docs), queries, "item", top=7).collect()
    for name, item in items:
        got = sorted((r["rank"], r.doc_id, r.score) for r in found if r.item == name)
        assert got == plain_ranking(documents, item, 7), name


def test_repeated_rows_are_ranked_each(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (3, "blue"), (4, "green")], "doc_id int, text string")
    found = search(index_documents(docs), spark.createDataFrame([(7, "fox"), (7, "fox")], "item int, text string"), "item").collect()
    assert sorted((r["rank"], r.doc_id or 0) for r in found) == [(1, 0), (1, 0), (2, 1), (2, 1), (3, 1), (3, 1)]


def test_empty_tables_rank_nothing(spark):
    docs = spark.createDataFrame([(1, "red fox")], "doc_id int, text string")
    assert search(index_documents(docs.limit(0)), docs, "doc_id").count() == 0
    assert search(index_documents(docs), docs.limit(0), "doc_id").columns == ["doc_id", "rank", "doc_id", "score"]


def test_joint_maximum_skips_a_segment_that_single_maxima_would_not():
    import numpy as np

    # Term 0 adds 10 to document 0, term 1 adds 10 to document 1; no document holds both.
    lists = dict(stops=np.array([1, 2]), places=np.array([0, 1]), impacts=np.array([10, 10]), best=np.array([10, 10, 0]), n_terms=2, size=2)
    assert len(rank_segment([(0, 1, 0)], least=11, **lists)[0]) == 0
    found, scores = rank_segment([(0, 1, 0)], least=10, **lists)
    assert found.tolist() == [0, 1] and scores.tolist() == [10, 10]
