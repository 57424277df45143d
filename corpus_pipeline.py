"""Turn raw documents into training tokens, in five stages.

Each stage reads what the one before wrote, so a failed run repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.contamination import without_contamination
from starmart.llm.near_duplicates import without_near_duplicates
from starmart.llm.pieces import encode_texts, share_model
from starmart.llm.quality_rules import good_documents
from starmart.llm.secrets import without_secrets
from starmart.llm.staging import staged

#: Similarity of documents of which one is kept, in per cent.
SIMILARITY = 80
#: Most probable segmentations found for each text.
SEGMENTATIONS = 3
#: Text encoded at once; little, because the memory of earlier stages is still in use.
BYTES_AT_ONCE = 1 << 19


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the limits of their language and source."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs, SIMILARITY)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; n_chars follows."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the SentencePiece model in the folder that TOKENIZER_DIR names.

    ids are the model's own; likeliest, score and alternatives hold the most probable
    segmentations, by how often each piece occurs in these texts.
    """
    model = share_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), docs)
    encoded = encode_texts(docs, model, n=SEGMENTATIONS, bytes_at_once=BYTES_AT_ONCE)
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "likeliest", "score", "alternatives", "restored")


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
