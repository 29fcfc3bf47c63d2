"""From raw documents to token ids: clean, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps, with their columns; the last returns their token ids.  Every stage's
result is written as a Parquet table, which the next one reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.byte_pairs import AT_ONCE, BytePairCodec
from crashlens.llm.exact_dedup import distinct_documents
from crashlens.llm.jobs import vocabulary
from crashlens.llm.line_rules import cleaned_documents
from crashlens.llm.mixing import mixed_documents
from crashlens.llm.simhash import one_per_group
from crashlens.session import run_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop bad lines, and documents that fail the rules."""
    return cleaned_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents with equal text."""
    return distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics come near their target shares."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, and whether decoding them gives its text again.

    A null text has no ids and counts as an empty one; repeated rows are kept;
    an empty table gives an empty result.
    """
    # Executors still hold memory of the earlier stages, so less text is taken at once.
    codec = BytePairCodec(spark, vocabulary("byte_bpe_multi_50k.tiktoken"), at_once=AT_ONCE // 4)
    encoded = docs.select("doc_id", "source", "lang", "text", codec.encode(F.col("text")).alias("token_ids"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id", "source", "lang", "token_ids",
        F.size("token_ids").alias("n_tokens"),
        (codec.decode(F.col("token_ids")) == text).alias("decodes"),
    )


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixture", mix_sources),
    ("byte pair encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(path := f"{folder}/{i}-{uuid.uuid4().hex[:8]}")
        docs = spark.read.parquet(path)
    return docs
