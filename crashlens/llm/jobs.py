"""Corpus jobs over a folder of Parquet tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (
    alignment,
    chat_format,
    exact_dedup,
    lexical_search,
    line_rules,
    mixing,
    quality_model,
    secret_scan,
    sharding,
    simhash,
    vector_search,
)
from crashlens.llm.byte_pairs import BytePairCodec
from crashlens.llm.rows import KEY
from crashlens.llm.word_counts import TokenCounter

#: Most tokens of a document that fit a training window.
TOKEN_LIMIT = 2048

SHARDS = 24

#: Documents found for each text, and neighbours found for each vector.
BEST_DOCUMENTS = 10
NEIGHBOURS = 20


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its sampling rate under the target mixture, and whether it was sampled."""
    return mixing.mixture_report(_table(spark, data_dir, "documents")).drop(*KEY)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its probability of being good, from its text, its source and its language."""
    return quality_model.quality_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its word and line measures and the verdict of the line rules."""
    return line_rules.quality_report(_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the spans of passwords, keys and random tokens in it."""
    docs = _table(spark, data_dir, "documents")
    return secret_scan.secret_report(docs, secret_scan.train(secret_scan.labelled_samples(docs)))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with digests of its token ids and of the bytes decoded from them."""
    codec = BytePairCodec(spark, vocabulary("byte_bpe_multi_50k.tiktoken"))
    encoded = _table(spark, data_dir, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size in bytes and tokens, and whether it exceeds the training window."""
    counter = TokenCounter(spark, vocabulary("word_bpe_49k.json"))
    docs = _table(spark, data_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        counter.count(F.col("text")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicate_report(_table(spark, data_dir, "documents")).drop(*KEY)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation, formatted and read back: its turns and the text that the loss covers, as digests."""
    found = chat_format.format_conversations(conversations)
    back = found.select("conv_id", "formatted", chat_format.read_back(F.col("formatted"), F.col("loss")).alias("back"))
    return back.select(
        "conv_id",
        "back.n_turns",
        F.sha2("back.turns", 256).alias("turns_sha256"),
        F.length("back.trained").cast("bigint").alias("loss_chars"),
        F.sha2("back.trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    return exact_dedup.duplicate_report(_table(spark, data_dir, "documents")).drop(*KEY)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard and place; shards differ by one row at most."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def lexical_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best by their words."""
    return lexical_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), BEST_DOCUMENTS)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings nearest to every twentieth one, by inner product."""
    return vector_search.best_matches(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, NEIGHBOURS)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how its tokens in two vocabularies line up."""
    docs = _table(spark, data_dir, "documents")
    return alignment.alignment_report(docs, vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model"))
