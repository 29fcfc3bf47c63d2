"""Relational building blocks shared by the jobs: size-checked joins, grouped
counts and sums, report ordering, top-n and exact-size hash samples.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.  Lookup
# sides here are one row per file or per cluster; beyond this bound the join
# falls back to a salted shuffle join.
BROADCAST_ROW_LIMIT = 50_000

# Number of salt buckets used to spread one hot join key over many tasks.
SALT_BUCKETS = 32

_TWO_53 = float(2**53)


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    row_limit: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Join a large table to a lookup table keyed by ``on``.

    The lookup side is broadcast only after counting it against ``row_limit``.
    Past the limit both sides are shuffled, with the large side salted by a
    deterministic hash of ``salt_cols`` and the lookup side copied once per
    salt, so a key holding a large share of the rows is split over
    ``buckets`` tasks.  The salt is a hash of the row, never a random number,
    so a recomputed partition after an executor loss gives the same rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("join_lookup supports inner, left, left_semi and left_anti joins")
    row_limit = BROADCAST_ROW_LIMIT if row_limit is None else row_limit
    buckets = SALT_BUCKETS if buckets is None else buckets
    if small.count() <= row_limit:
        return big.join(F.broadcast(small), list(on), how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(buckets))
    salted_big = big.withColumn("_salt", salt.cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")


def count_by(df: DataFrame, key: str, name: str = "incident_count") -> DataFrame:
    """Rows per non-null key value.  Partial aggregation runs before the shuffle,
    so a key holding a large share of the rows costs one row per task."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def sort_report(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Order a report by its measure descending, ties by key ascending."""
    return df.orderBy(F.col(measure).desc(), F.col(key).asc())


def rank_report(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Add the 1-based position of each row in the report order.

    Reports hold one row per distinct label, a small table after the
    aggregation, so the single ordered window is cheap.
    """
    from pyspark.sql import Window

    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_hash(seed: int, keys: Sequence[str]) -> Column:
    """Deterministic 64-bit hash of the row keys under a seed."""
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def unit_uniform(seed: int, keys: Sequence[str]) -> Column:
    """A value in [0, 1) that is uniform over rows and fixed by seed and keys."""
    return F.pmod(row_hash(seed, keys), F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def sample_exact(df: DataFrame, n: int, keys: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, each row equally likely.

    The rows with the ``n`` smallest hash values win, so the choice depends
    only on the seed and the row keys.  To keep the final ordered take small
    at any scale, rows are first filtered to a hash range expected to hold
    about ``n`` rows with a wide margin, and the range is widened in the rare
    case it holds too few; the result is the same as a full ordered take.
    """
    if n <= 0:
        return df.limit(0)
    u = unit_uniform(seed, keys)
    total = df.count()
    if total <= n:
        return df
    fraction = min(1.0, n / total * 1.2 + 64.0 / total)
    while fraction < 1.0:
        kept = df.where(u < F.lit(fraction))
        if kept.count() >= n:
            break
        fraction = min(1.0, fraction * 2)
    else:
        kept = df
    ordered = kept.withColumn("_u", u).orderBy("_u", *keys).limit(n)
    return ordered.drop("_u")


def jitter(col: Column | str, width: float, seed: int, keys: Sequence[str]) -> Column:
    """Add noise uniform in [-width, width], fixed per row, seed and axis."""
    c = F.col(col) if isinstance(col, str) else col
    return c + F.lit(width) * (F.lit(2.0) * unit_uniform(seed, keys) - F.lit(1.0))
