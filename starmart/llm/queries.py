"""Corpus jobs: each takes ``(spark, folder)``, reads whole tables there and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.contamination import find_contamination
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.perplexity import classify_fluency
from starmart.llm.personal_data import KINDS, find_personal_data
from starmart.llm.pieces import encode_texts, share_model
from starmart.llm.quality_rules import judge_quality, quality_limits, text_counts
from starmart.llm.ranked_search import index_documents, search
from starmart.llm.secrets import STRONG, find_secrets
from starmart.llm.shards import describe_documents, kd_shards, number_rows
from starmart.llm.staging import staged
from starmart.llm.url_filters import filter_urls
from starmart.llm.web_archives import read_archives, write_archives
from starmart.llm.whitening import whiten
from starmart.session import checkpoint_dir, new_run_id


SHARDS = 8
SEGMENTATIONS = 3
COMPONENTS = 16
RANKED = 50
#: Rules of the url filter: host/path and verdict.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts over every whole document and the verdict of the quality rules."""
    documents = _table(spark, folder, "documents")
    counted = staged(documents.select("doc_id", "lang", "source", text_counts(documents).alias("c")).select("doc_id", "lang", "source", "c.*"), "text-counts")
    judged = judge_quality(counted, quality_limits(counted))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one document kept per group."""
    return near_duplicate_groups(_table(spark, folder, "documents"), percent=85)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages, with a digest of the items found."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, run: total + run["end"] - run["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "hits", "items",
    )


def _listed(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every whole document, with a digest of those found by the strong patterns."""
    found = find_secrets(_table(spark, folder, "documents"))
    strong = F.filter("secrets", lambda s: s["kind"].isin(*STRONG))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, STRONG), F.sha2(_listed(strong).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of near equal bytes and number them within each."""
    placed = kd_shards(describe_documents(_table(spark, folder, "documents")), shards=SHARDS)
    numbered = number_rows(placed.select("doc_id", "size", "text_crc32", "shard"), "shard", "doc_id")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def _article(html: Column) -> Column:
    """The text of a page's article, less the heading, which repeats the text's first words."""
    text = F.regexp_extract(html, r"(?s)<article[^>]*>(.*)</article>", 1)
    text = F.regexp_replace(text, r"(?s)^\s*<h1[^>]*>.*?</h1>|<[^>]*>", "")
    for escaped, plain in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url.

    A page is labelled if its whole article is the text of a document with a quality
    and toxicity label; white space does not count.
    """
    pages = _table(spark, folder, "pages")
    digest = lambda text: F.sha2(F.nullif(F.regexp_replace(text, r"\s+", ""), F.lit("")).cast("binary"), 256).alias("digest")
    labels = _table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    known = _table(spark, folder, "documents").select("doc_id", digest(F.col("text"))).join(labels, "doc_id")  # no text is shuffled
    known = known.groupBy("digest").agg(F.min("good").alias("good"))
    labelled = pages.select("page_id", digest(_article(F.col("html")))).join(known, "digest").select("page_id", "good")
    return filter_urls(pages, labelled, URL_RULES)


def encoded_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of every whole document, its next best segmentations, and whether decoding restores it.

    The model file defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = share_model(spark, model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), documents)
    encoded = encode_texts(documents, model, n=SEGMENTATIONS)
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", "likeliest", "score", "alternatives", "restored")


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """The perplexity of every document under a model of the trusted ones, and whether its language allows it."""
    trusted = _table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return classify_fluency(_table(spark, folder, "documents"), trusted)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every whole document, with a digest of what the exact patterns found."""
    found = find_personal_data(_table(spark, folder, "documents"))
    exact = F.filter("personal", lambda s: s["exact"])
    count = lambda kind: F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(exact).cast("binary"), 256).alias("base_sha256"), _listed(F.col("personal")).alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the first principal components of all of them, one row per component."""
    found = whiten(_table(spark, folder, "embeddings"), "vec_id", "embedding", COMPONENTS)
    rows = found.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.col("explained")[F.col("at")].alias("explained"), "identity_error")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and read the records back."""
    target = f"{checkpoint_dir(spark).rstrip('/')}/web-archives-{new_run_id()}"
    records = read_archives(write_archives(_table(spark, folder, "pages"), "page_id", "url", "html", target))
    number = lambda name: F.col(name).cast("bigint")
    return records.select(number("record_key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "verified")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item by the words they share."""
    return search(index_documents(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"), "item_id", top=RANKED)
