"""Exact duplicates by composable polynomial fingerprints.

Texts are equal if they are identical once white space is deleted.  Each text
is hashed in chunks; a chunk's polynomial hash joins the hash of what stands
before it by a shift over the chunk's length, so a text of any size needs one
chunk of working memory and gives the same fingerprint however it was cut.
Texts with equal fingerprints are then compared chunk by chunk, through the
SHA-256 of each chunk, so no text leaves its task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.rows import KEY, SPACES, join_groups, saved, with_row_key, without_rows

CHUNK = 1 << 16

#: Two primes below 2**31 give 62 bits; a chunk's sum of products stays below 2**63.
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003


class Polynomial:
    """Polynomial hashes of byte strings modulo a prime."""

    def __init__(self, prime: int, base: int = BASE):
        self.prime, self.base = prime, base
        powers = [1]
        for _ in range(CHUNK - 1):
            powers.append(powers[-1] * base % prime)
        self.powers = np.array(powers[::-1], np.int64)

    def chunk(self, data: np.ndarray) -> int:
        return int(data @ self.powers[CHUNK - len(data) :]) % self.prime

    def join(self, left: int, right: int, right_length: int) -> int:
        """The hash of two strings end to end, from the hash of each."""
        return (left * pow(self.base, right_length, self.prime) + right) % self.prime


def fingerprint(chunks: list[bytes], hashes: list[Polynomial]) -> int:
    """One number from the joined chunk hashes under every prime."""
    found = [0] * len(hashes)
    for chunk in chunks:
        data = np.frombuffer(chunk, np.uint8).astype(np.int64)
        found = [h.join(x, h.chunk(data), len(data)) for x, h in zip(found, hashes)]
    result = 0
    for x in found:
        result = result << 31 | x
    return result


def fingerprints(docs: DataFrame, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """Length, fingerprint and digests of every text of a table with row keys; null counts as empty."""

    @F.arrow_udf("struct<fingerprint bigint, chunks binary, text_sha256 string>")
    def digests(texts: pa.Array) -> pa.Array:
        hashes = [Polynomial(p) for p in primes]
        rows = []
        for text in texts.cast(pa.binary()):
            data = (text.as_py() or b"").translate(None, SPACES.encode())
            chunks = [data[i : i + CHUNK] for i in range(0, len(data), CHUNK)]
            whole = hashlib.sha256(data)
            parts = [hashlib.sha256(c).digest() for c in chunks] if len(chunks) > 1 else [whole.digest()]
            rows.append((fingerprint(chunks, hashes), b"".join(parts), whole.hexdigest()))
        columns = zip(*rows) if rows else ((), (), ())
        kinds = {"fingerprint": pa.int64(), "chunks": pa.binary(), "text_sha256": pa.string()}
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], list(kinds))

    points = F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    found = docs.select(*KEY, "doc_id", points.alias("n_points"), digests(F.col("text")).alias("found"))
    return found.select(*KEY, "doc_id", "n_points", "found.*")


def duplicate_report(docs: DataFrame, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """One row per document with the document that stays for its text, and the row's key.

    Of equal texts the row with the most code points in the original text
    stays, then the one with the smallest ``doc_id`` (null last), then the one
    stored first, so exactly one of fully repeated rows stays.  Null counts as
    an empty text.  An empty table gives an empty one.  Only ``doc_id`` and
    ``text`` are read.
    """
    prints = saved(fingerprints(with_row_key(docs), primes))
    order = F.struct(-F.col("n_points"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), *KEY)

    def groups(*by: str) -> DataFrame:
        sizes = F.count(F.lit(1)).alias("group_size")
        chunks = [F.min("chunks").alias("low"), F.max("chunks").alias("high")]
        found = prints.groupBy(*by).agg(sizes, F.min(order).alias("first"), *chunks)
        return saved(found.withColumn("mixed", F.col("low") != F.col("high")).drop("low", "high"))

    by = ["fingerprint"]
    found = groups(*by)
    if not found.where("mixed").isEmpty():
        # Different texts share a fingerprint: from here on the chunks tell them apart.
        by = ["fingerprint", "chunks"]
        found = groups(*by)
    first = F.col("first")
    return join_groups(prints, found.drop("mixed"), by, "group_size").select(
        *KEY,
        "doc_id",
        first["doc_id"].alias("keep_id"),
        "group_size",
        ((first[KEY[0]] == F.col(KEY[0])) & (first[KEY[1]] == F.col(KEY[1]))).alias("kept"),
        "text_sha256",
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The documents without their copies, with all columns."""
    keyed = with_row_key(docs)
    return without_rows(keyed, duplicate_report(docs).where(~F.col("kept")))
