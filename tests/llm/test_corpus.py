"""Corpus operators against plain Python versions, on small rows with odd cases.

All texts, credentials and personal data here are made up for the tests.
"""

import json
import os
import random
import re
from collections import Counter, defaultdict
from html import escape
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starmart.llm import near_duplicates, word_model
from starmart.llm.contamination import find_contamination, without_contamination
from starmart.llm.executors import BATCH_BYTES, ship_package
from starmart.llm.near_duplicates import connected_components, near_duplicate_groups, without_near_duplicates
from starmart.llm.perplexity import classify_fluency, kneser_ney
from starmart.llm.personal_data import EXAMPLES, _read_example, find_personal_data
from starmart.llm.pieces import PieceModel, decode_ids, encode_texts, share_model
from starmart.llm.quality_rules import good_documents, judge_quality, quality_limits, text_counts
from starmart.llm.quantile_sketches import bucket, merged, quantiles
from starmart.llm.queries import page_verdicts
from starmart.llm.secrets import find_secrets, without_secrets
from starmart.llm.shards import describe_documents, kd_shards, number_rows
from starmart.llm.tool_calls import link_tool_calls
from starmart.llm.url_filters import filter_urls, judge_templates, path_templates
from starmart.llm.word_model import word_perplexities

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns that clash with names the operators use inside.
SCHEMA = "doc_id bigint, text string, lang string, source string, hits string, secrets int, kept string, text_key int, n_words int"


def prose(seed, words=120):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioubcdfglmnprst") for _ in range(pick.randint(2, 8))) for _ in range(words))


def documents(spark, texts):
    rows = [(k, text, "en" if k % 5 else None, f"s{k % 2}" if k % 7 else None, "h", 1, "k", 2, 3) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "one", "two words", "é ß 梦 \u2581 \U0001f600", "x" * 30_000, "same " * 400]


def shingles(text):
    words = WORDS.findall((text or "").lower())
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def similar_groups(texts, percent):
    sets = [shingles(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    return least


def edited(text, seed, edits):
    pick, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, percent):
    base = prose(1, 300)
    texts = ODD + [prose(k) for k in range(2, 12)] + [base] * 3 + [edited(base, k, k % 12) for k in range(150)] + [base.upper()]
    docs = documents(spark, texts)
    found = {row.doc_id: row for row in near_duplicate_groups(docs, percent).collect()}
    want = similar_groups(texts, percent)
    assert [found[k].component_id for k in range(len(texts))] == want
    assert [found[k].n_shingles for k in range(len(texts))] == [len(shingles(t)) for t in texts]
    kept = without_near_duplicates(docs, percent)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted({k for k, c in enumerate(want) if k == c})


def test_least_text_of_a_large_cluster_is_compared_with_the_others(spark, monkeypatch):
    key = lambda text: near_duplicates._set_hash(near_duplicates._shingles(text.encode()))
    base = prose(70, 300)
    least, twin = sorted((edited(base, k, 1) for k in (1, 2)), key=key)
    looser = next(text for k in range(3, 10_000) if key(text := edited(base, k, 13)) > key(least))
    outsider = next(text for k in range(100, 10_000) if key(text := prose(k)) < key(least))
    # The twins share only a key that the outsider leads; the looser text brings both into one cluster.
    holders = [(1, least), (1, looser), (2, looser), (2, twin), (3, outsider), (3, least), (3, twin)]
    posted = spark.createDataFrame([(k, key(text), len(shingles(text))) for k, text in holders], "key bigint, text_key bigint, n_shingles bigint")
    monkeypatch.setattr(near_duplicates, "_posted", lambda texts, percent: posted)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 1)
    found = near_duplicate_groups(documents(spark, [least, twin, looser, outsider])).collect()
    assert {row.doc_id: row.component_id for row in found} == {0: 0, 1: 0, 2: 2, 3: 3}


def test_near_duplicates_of_repeated_rows_and_null_ids(spark):
    text = prose(3)
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id bigint, text string")
    got = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicate_groups(rows).collect()), key=str)
    assert got == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(200, 199)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert {n: c for n, c in found.items() if n != c} == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 140)}, 200: 199}


def test_contamination_equals_plain_search(spark):
    items = [(1, prose(20, 40)), (2, "Short item"), (3, "one"), (3, "one"), (None, prose(21, 12)), (4, None), (5, "!!"), (6, prose(20, 40))]
    texts = ODD + [prose(22) + " " + items[0][1][20:] + ", end", "A SHORT, item here", prose(23), items[4][1], items[0][1][:60]]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    docs = documents(spark, texts)
    found = {row.doc_id: row for row in find_contamination(docs, benchmark).collect()}
    for k, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            size = min(10, len(item))
            for at in range(len(words) - size + 1) if size else ():
                if any(words[at : at + size] == item[w : w + size] for w in range(len(item) - size + 1)):
                    hit.update(range(at, at + size))
                    names.add(item_id)
        assert found[k].n_words == len(words)
        assert {w for run in found[k].hits for w in range(run.start, run.end)} == hit
        assert found[k].items == sorted(str(n) for n in names - {None})
    clean = without_contamination(docs, benchmark)
    assert clean.columns == docs.columns
    assert {row.doc_id for row in clean.collect()} == {k for k in found if not found[k].hits}
    assert without_contamination(docs, benchmark.limit(0)).count() == len(texts)


def test_quality_counts_and_adaptive_limits(spark):
    junk = " ".join(w + "###" for w in prose(30).split())
    texts = ODD + [prose(k) for k in range(40)] + [junk, (prose(31, 60) + "\n") * 2]
    docs = documents(spark, texts)
    counted = docs.select("doc_id", "lang", "source", text_counts(docs).alias("c")).select("doc_id", "lang", "source", "c.*")
    rows = {row.doc_id: row for row in judge_quality(counted, quality_limits(counted)).collect()}
    for k, text in enumerate(texts):
        words, lines = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {w for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for w in (k, k + 1, k + 2)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        row = rows[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.kept == (8 <= k < 48), k
    good = good_documents(docs)
    assert good.columns == docs.columns and good.count() == 40
    assert good_documents(docs.limit(0)).count() == 0


def test_sketches_merge_and_give_quantiles(spark):
    values = spark.range(1, 10_001).select((F.col("id") % 3).alias("k"), bucket(F.col("id").cast("double")).alias("bucket"))
    parts = values.groupBy("k", "bucket").agg(F.count("*").alias("weight")).withColumn("all", F.lit(0))
    row = quantiles(merged(parts, "all"), ["all"], low=0.1, high=0.9).first()
    assert row.total == 10_000 and abs(row.low - 1000) < 20 and abs(row.high - 9000) < 180


def test_secrets_and_linked_parts(spark):
    key = "Zx9" + "aB3dE5fG7hJ9kL1mN3pQ5rS7"
    texts = [None, "", 'é token = "abcdefgh1" x', "token:abc", "AKIA" + "Q7" * 8 + " é " + "ab" * 16, f"login: maria.d\nkey is {key}", f"{prose(40)} {key}", "login: maria.d " + prose(41, 80) + f" {key}", "see https://example.com/page for more"]
    docs = documents(spark, texts)
    found = {row.doc_id: [(s.kind, texts[row.doc_id][s.start : s.end]) for s in row.secrets] for row in find_secrets(docs).collect()}
    assert found == {
        0: [], 1: [], 2: [("assign", 'token = "abcdefgh1')], 3: [], 4: [("access", "AKIA" + "Q7" * 8), ("hex", "ab" * 16)],
        5: [("identifier", "login: maria.d"), ("random", key)], 6: [], 7: [], 8: [],
    }
    masked = without_secrets(docs)
    assert masked.columns == docs.columns
    text = {row.doc_id: row.text for row in masked.collect()}
    assert text[0] is None and text[4] == "[SECRET] é [SECRET]" and text[5] == "[SECRET]\nkey is [SECRET]" and text[6] == texts[6]


def test_shards_are_even_and_keep_copies_together(spark):
    texts = ODD + [prose(k, 20 + k % 90) for k in range(900)] + [prose(5, 50)] * 4
    docs = documents(spark, texts)
    rows = number_rows(kd_shards(describe_documents(docs), shards=6), "shard", "doc_id").collect()
    weight, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for row in rows:
        weight[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
        places[texts[row.doc_id] or ""].add(row.shard)
        assert row["size"] == len((texts[row.doc_id] or "").encode()) + 1
    assert set(weight) == set(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(weight.values()) - min(weight.values()) < 30_002 and all(len(p) == 1 for p in places.values())
    assert kd_shards(describe_documents(docs.limit(0)), shards=3).count() == 0


def shard_bytes(spark, texts, **size):
    """The bytes of each shard and the shards that hold each text, for documents of one language and source."""
    docs = spark.createDataFrame([(k, text, "en", "web") for k, text in enumerate(texts)], "doc_id bigint, text string, lang string, source string")
    weight, places = Counter(), defaultdict(set)
    for row in kd_shards(describe_documents(docs), **size).collect():
        weight[row.shard] += row["size"]
        places[texts[row.doc_id]].add(row.shard)
    return weight, places


def test_heavy_groups_of_copies_stay_whole(spark):
    texts = [f"{k:03}" + "x" * 96 for k in range(300) for _ in range(8)]  # each group is 2.7% of a shard
    weight, places = shard_bytes(spark, texts, shards=8)
    assert len(weight) == 8 and max(map(len, places.values())) == 1
    assert max(weight.values()) < 1.1 * min(weight.values())
    # One text in half of all rows is divided, the others are not.
    weight, places = shard_bytes(spark, texts + ["y" * 99] * 2400, shards=8)
    assert len(weight) == 8 and max(weight.values()) < 1.15 * min(weight.values())
    assert sum(len(found) > 1 for found in places.values()) == 1


def test_many_shards_of_a_given_size(spark):
    weight, places = shard_bytes(spark, [prose(k, 20) for k in range(6000)], target_bytes=6000)
    total = sum(weight.values())
    assert sorted(weight) == list(range(-(-total // 6000))) and len(weight) > 50
    assert max(weight.values()) < 1.3 * total / len(weight) and max(map(len, places.values())) == 1


def test_url_rules_and_templates(spark):
    urls = [None, "nothing", "http://A.org", "https://x.org/a?b", "http://shop.net/bad/1", "ftp://com/x://y"]
    urls += [f"http://shop.net/{'bad' if k % 2 else 'good'}/{k}" for k in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    labels = pages.where("page_id > 5").selectExpr("page_id", "page_id % 2 = 0 as good")
    found = {row.page_id: row for row in filter_urls(pages, labels.union(labels), {"org/": "allow", "x.org/": "block"}).collect()}
    assert len(found) == len(urls)
    assert [(found[k].host, found[k].path, found[k].rule) for k in range(6)] == [
        ("", "", None), ("", "", None), ("a.org", "", None), ("x.org", "/a", "x.org/"), ("shop.net", "/bad/1", None), ("com", "/x://y", None)]
    assert {(found[k].template, found[k].verdict) for k in range(6, 206)} == {("/good/*", "allow"), ("/bad/*", "block")}
    assert found[4].verdict == "block" and found[3].verdict == "block"


def test_pages_take_the_label_of_their_whole_text(spark, tmp_path):
    opening = prose(60, 30)
    texts = [f"{opening} & <{k}>\n{prose(61 + k)}" for k in range(60)]
    html = lambda text: f"<nav>x</nav><article><h1>{escape(text[:60])}</h1><p><b>{escape(text)}</b></p></article><footer>y</footer>".replace("\n", "</p>\n<p>")
    tables = {
        "documents": (list(enumerate(texts)), "doc_id int, text string"),
        "labels": ([(k, k % 2, 0) for k in range(60)], "doc_id int, quality int, toxic int"),
        "pages": ([(k, f"http://shop.net/{'good' if k % 2 else 'bad'}/{k}", html(text)) for k, text in enumerate(texts)], "page_id int, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = page_verdicts(spark, str(tmp_path)).collect()
    assert len(found) == 60 and all(row.verdict == ("allow" if row.page_id % 2 else "block") for row in found)


def test_bad_templates_do_not_chain_to_good_ones(spark):
    sizes = {f"/bad{n}": (n, False) for n in (100, 40, 20, 10, 3)} | {"/new": (1, None)} | {f"/good{n}": (n, True) for n in (3, 10, 40, 100, 1000)}
    rows = [("shop.net", template, good) for template, (n, good) in sizes.items() for _ in range(n)]
    found = {row.template: row.verdict for row in judge_templates(spark.createDataFrame(rows, "host string, template string, good boolean")).collect()}
    assert {template for template, verdict in found.items() if verdict == "block"} == {"/bad100", "/bad40", "/bad20", "/bad10"}
    assert len(found) == len(sizes)


def test_small_sections_with_other_labels_stay_apart(spark):
    pages = spark.createDataFrame([(k, f"http://shop.net/s{k % 80}/{k}") for k in range(1600)], "page_id int, url string")
    found = filter_urls(pages, pages.selectExpr("page_id", "page_id % 80 <> 7 as good"), {}).collect()
    assert {(row.template, row.verdict) for row in found if row.page_id % 80 == 7} == {("/s7/*", "block")}
    assert {(row.template, row.verdict) for row in found if row.page_id % 80 != 7} == {("/*/*", "allow")}


def test_tool_calls(spark):
    call = lambda turn, call_id, arguments, needs=None, name="find": (1, turn, "call", call_id, name, arguments, needs, None)
    result = lambda turn, call_id: (1, turn, "result", call_id, None, None, None, "ok")
    events = [
        call(1, "a", '{"q":"x", "n": 2}'), result(2, "a"), call(3, "b", '{"n":"2","z":1}', "a"), result(4, "b"), call(5, "c", "no json", "b"),
        call(6, "a", '{"q":"again"}'), call(7, None, '{"q":"x"}'), result(8, "missing"), call(9, "d", '{"q":"x"}', "e"), call(10, "e", '{"q":"x"}', "d"), call(11, "f", "{}", "gone", "other"),
    ]
    events += [(1, 12, "message", None, None, None, None, "hello"), (1, 13, None, "a", None, None, None, None)]
    schema = "conv_id int, turn int, kind string, call_id string, name string, arguments string, needs string, content string"
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)], "tool string, parameter string, type string, required boolean")
    found = {row.turn: row for row in link_tool_calls(spark.createDataFrame(events, schema), tools).collect()}
    assert {turn: (row.step, row.problems) for turn, row in found.items()} == {
        1: (0.0, []), 2: (0.5, []), 3: (1.0, ["missing q", "unknown z", "wrong type n"]), 4: (1.5, []), 5: (2.0, ["no result", "arguments are not an object"]),
        6: (0.0, ["repeated id"]), 7: (None, ["no id", "no result"]), 8: (None, ["no call"]), 9: (None, ["no result", "cycle"]), 10: (None, ["no result", "cycle"]), 11: (0.0, ["no result", "unknown tool"]),
        12: (None, []), 13: (None, []),
    }
    assert found[1].record == '{"arguments":{"n":2,"q":"x"},"call_id":"a","kind":"call","name":"find","turn":1}'
    assert json.loads(found[2].record)["content"] == "ok"


def test_pieces_restore_every_text_and_rank_segmentations(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, ODD + ["  two  spaces \n\n tab\t", prose(50)])
    rows = decode_ids(encode_texts(docs, shared := share_model(spark, path), n=3), shared).collect()
    assert all(row.decoded == (row.text or "") and row.restored for row in rows)
    model = PieceModel(open(path, "rb").read())

    def every(word):
        if not word:
            yield 0.0, []
        for end in range(1, len(word) + 1):
            if word[:end] in model.pieces:
                piece, score = model.pieces[word[:end]]
                yield from ((score + more, [piece, *ids]) for more, ids in every(word[end:]))

    for word in (" thing", " stations", "a"):
        want = sorted(every(word), reverse=True)[:6]
        assert np.allclose([s for s, _ in model.segmentations(word, 6)], [s for s, _ in want])
    # Words solved together and those solved alone score as the search says.
    for word in (" thing", "the" * 30, " \U0001f600the", "stations"):
        solved, (first, second) = model.solve(pa.array([word, "a"])), model.segmentations(word, 2)
        assert np.isclose(solved.scores[0], first[0]) and np.isclose(solved.losses[0], first[0] - second[0], atol=1e-5)
    own = SentencePieceProcessor(model_file=path)
    assert all(row.ids == own.encode(row.text or "") for row in rows if "\u2581" not in (row.text or ""))


def test_best_other_segmentations_with_counted_pieces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, ["the stations", "a thing\nnow", "the", "in", *(prose(k, 30) for k in range(30))])
    shared = share_model(spark, path, docs)
    model = shared.value
    own = SentencePieceProcessor(model_file=path)
    counts = Counter(i for row in docs.collect() for i in own.encode(row.text))
    # A byte is as unlikely as the rarest piece.
    likely = lambda ids: sum(np.log((counts[i] * (not own.is_byte(i)) + 1) / (sum(counts.values()) + own.vocab_size())) for i in ids)

    def every(word):
        if not word:
            yield []
        for end in range(1, len(word) + 1):
            if word[:end] in model.pieces:
                yield from ([model.pieces[word[:end]][0], *rest] for rest in every(word[end:]))

    for row in encode_texts(docs.where("doc_id < 4"), shared, n=3).collect():
        ways = [list(every(word)) for word in re.findall(r"[ ]*[^ \n]+|\n", " " + row.text)]
        ways = [[[own.piece_to_id("<0x0A>")]] if not some else some for some in ways]
        want = sorted((likely(sum(text, [])) for text in product(*ways)), reverse=True)[:3]
        assert np.isclose(row.score, likely(row.likeliest)) and np.allclose([row.score, *(a.score for a in row.alternatives)], want)
        assert row.ids == own.encode(row.text)
        for other in row.alternatives:
            ids = list(row.likeliest)
            for change in reversed(other.changes):
                ids[change["at"] : change["at"] + change["drop"]] = change.ids
            assert np.isclose(likely(ids), other.score) and model.decode(np.array(ids)) == row.text


def test_kneser_ney_sums_to_one():
    counts = np.random.default_rng(1).poisson(0.7, (5, 5, 5))
    assert np.allclose((2 ** kneser_ney(counts)).sum(axis=-1), 1)


@pytest.mark.parametrize("common", [0, 1000])
def test_word_perplexities_equal_a_plain_model(spark, monkeypatch, common):
    monkeypatch.setattr(word_model, "COMMON_PAIRS", common)
    pick, words = random.Random(3), [f"w{k}" for k in range(12)]
    texts = [" ".join(pick.choices(words, range(1, 13), k=pick.randrange(1, 30))) for _ in range(60)] + ["new w1 W2, w3", "new w1 W2, w3", "?!", "", None]
    docs = documents(spark, texts).select("doc_id", "text", F.xxhash64("text").alias("key"))
    numbers = {word: k for k, word in enumerate(words, 2)}
    runs = [[0, *(numbers.get(word.strip(",?!").lower(), 1) for word in (text or "").split()), 0] for text in texts]
    counts = np.zeros((14, 14), int)
    for run in runs[:40]:
        np.add.at(counts, (run[:-1], run[1:]), 1)
    bits = kneser_ney(counts)
    found = docs.join(word_perplexities(docs, docs.where("doc_id < 40")), "key", "left").collect()
    assert len(found) == len(texts)
    for row in found:
        run = runs[row.doc_id]
        assert row.word_perplexity is None if row.doc_id >= 62 else np.isclose(row.word_perplexity, 2 ** -bits[run[:-1], run[1:]].mean(), rtol=1e-5)


def test_fluency_rejects_words_in_disorder(spark):
    chain = ["the", "old", "man", "went", "down", "to", "sea", "and", "sang"]
    ordered = lambda k: " ".join((chain[k % 9 :] + chain[: k % 9]) * 8)
    shuffled = lambda k: " ".join(random.Random(k).sample(chain * 8, 72))
    docs = documents(spark, [ordered(k) for k in range(400)] + [shuffled(k) for k in range(5)])
    found = classify_fluency(docs, docs.where("doc_id < 400").select("doc_id")).where("doc_id >= 400").collect()
    assert len(found) == 5 and all(row.perplexity > row.perplexity_limit and not row.kept for row in found)


def test_fluency_rejects_foreign_text(spark):
    train, held_out = [prose(k) for k in range(60)], [prose(k) for k in range(100, 130)]
    noise = ["".join(random.Random(k).choice("#@$%!?|<>=") for _ in range(300)) for k in range(10)]
    docs = documents(spark, train + held_out + noise + ODD[:3])
    kept = [row.kept for row in sorted(classify_fluency(docs, docs.where("doc_id < 60").select("doc_id")).collect(), key=lambda r: r.doc_id)]
    assert sum(kept[60:90]) >= 28 and not any(kept[90:])
    assert classify_fluency(docs.limit(0), docs.select("doc_id").limit(0)).count() == 0


def test_fluent_texts_of_any_length_are_kept(spark):
    texts = [prose(k) for k in range(600)] + [" ".join(prose(k) for k in range(at, at + 150)) for at in (1000, 2000, 3000)]
    docs = documents(spark, texts).withColumn("lang", F.lit("en"))
    found = classify_fluency(docs, docs.where("doc_id < 600").select("doc_id")).where("doc_id >= 600").collect()
    assert len(found) == 3 and all(row.kept for row in found)


def test_personal_data(spark):
    texts = ["ä anna@mail.example.com!", "at 10.0.0.256 or 10.0.0.25", "card 4111 1111 1111 1111", "call +1 (017) 555-7713 now", "tel: (030) 555-1299.", "in 2019 we sold 1200", None, "", "9" * 50_000 + "a@" * 500]
    found = {row.doc_id: [(s.kind, texts[row.doc_id][s.start : s.end], s.exact) for s in row.personal] for row in find_personal_data(documents(spark, texts)).collect()}
    assert found == {
        0: [("email", "anna@mail.example.com", True)], 1: [("ip", "10.0.0.25", True)], 2: [("card", "4111 1111 1111 1111", True)], 3: [("phone", "+1 (017) 555-7713", True)],
        4: [("phone", "(030) 555-1299", False)], 5: [], 6: [], 7: [], 8: [],
    }


#: Lines the field has not seen, made up like its examples.
UNSEEN = """
give me a ring on [phone 020 7946 0555] tonight
tel: [phone (0161) 496 0301] or come by
phone [phone 555-0177] for a table
mobile [phone 07700 900 118] please
dial [phone (415) 555-0132] now
mail [email rosa@office] the list
write to [email k.lind@homeserver] today
ask [email tom@localhost] first
host [ip 10.1.2.3]:9090 is down
from [ip 192.168.7.0]/24 inwards
address [ip 172.20.0.5]:22 answered
card [card 4000.9876.5432.1017] was lost
visa [card 4716/1234/5678/9012] expired
in 2004 we had 310 guests
page 77 of 912
version 4.1.7 of 2020-09-30
order 4242000011112223 has left
at 07:45 on 03/11/2018
about 8 000 cups and 450 plates
meet @ five
ratio 21:9 or 3:2
"""


def test_learned_spans_on_unseen_lines(spark):
    lines = [_read_example(line) for line in UNSEEN.strip().splitlines()]
    assert not {text for text, _ in lines} & {_read_example(line)[0] for line in EXAMPLES.splitlines()}
    found = {row.doc_id: {(s.start, s.end, s.kind) for s in row.personal} for row in find_personal_data(documents(spark, [text for text, _ in lines])).collect()}
    for kind in ("email", "ip", "card", "phone"):
        want = {(k, *span) for k, (_, spans) in enumerate(lines) for span in spans if span[2] == kind}
        got = {(k, *span) for k, spans in found.items() for span in spans if span[2] == kind}
        print(kind, "precision", len(want & got), "of", len(got), "recall", len(want & got), "of", len(want))
        assert len(want & got) >= 0.7 * max(len(want), len(got)), (kind, want ^ got)


def test_pipeline_tokens_come_with_the_likeliest_segmentations(spark):
    texts = [prose(k, 30) for k in range(4)] + ODD[:3]
    docs = documents(spark, texts)
    found = {row.doc_id: row for row in corpus_pipeline.tokens(spark, docs, "").collect()}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = SentencePieceProcessor(model_file=path)
    expected = {row.doc_id: row for row in encode_texts(docs, share_model(spark, path, docs), n=3).collect()}
    assert len(found) == len(texts)
    for k, row in found.items():
        assert all(row[name] == expected[k][name] for name in ("ids", "likeliest", "score", "alternatives")) and row.restored
        assert k > 3 or (row.ids == own.encode(texts[k]) and len(row.alternatives) == 2)


def test_batches_for_python_are_bounded_unless_the_session_bounds_them(spark):
    setting, session = "spark.sql.execution.arrow.maxBytesPerBatch", spark.newSession()
    ship_package(session)
    assert session.conf.get(setting) == BATCH_BYTES
    session.conf.set(setting, "3m")
    ship_package(session)
    assert session.conf.get(setting) == "3m"
