"""Near-duplicates by SimHash, with a search by the generalised pigeonhole principle.

The 64 bits of a fingerprint are grouped into parts, correlated bits together.
If the allowed distances of the parts add up to (distance - parts + 1), two
fingerprints within the distance are close enough in at least one part.
Dynamic programming shares the allowance out where it makes the fewest
candidates, as estimated from the counts of part values over all fingerprints.
Fingerprints then meet in buckets by part value and are verified there.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import components
from crashlens.llm.rows import KEY, join_groups, saved, with_row_key, without_rows

BITS = 64
PARTS = 4
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

#: Buckets with more fingerprints are split by further bits, so a task compares at most the square of this.
BUCKET = 1024

#: Candidate pairs that one more probe of the index costs as much as.
PROBE_COST = 4


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: each bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], ">u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        counts += np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The row key, ``doc_id`` and fingerprint (as a signed number) of every document; null counts as empty."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [simhash(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.select(*KEY, "doc_id", hashed(F.col("text")).alias("print"))


def correlated_parts(prints: DataFrame, parts: int = PARTS) -> list[list[int]]:
    """Equal parts of the bits, each grown from one bit by those that go with it most often.

    Only the 64 x 64 counts of bits set together reach the driver.
    """

    @F.arrow_udf("array<bigint>")
    def together(values: pa.Array) -> pa.Array:
        bits = np.unpackbits(np.asarray(values).astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
        rows = [None] * len(values)
        if len(bits):
            rows[0] = (bits.T @ bits)[:, ::-1][::-1].astype(np.int64).ravel()
        return pa.array(rows, pa.list_(pa.int64()))

    counted = prints.select(F.posexplode(together(F.col("print")))).groupBy("pos").agg(F.sum("col").alias("n"))
    both = np.zeros(BITS * BITS)
    for row in counted.collect():
        both[row["pos"]] = row["n"]
    both = both.reshape(BITS, BITS)
    share = np.diag(both) / max(1, prints.count())
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    likeness = np.abs(both / max(1, prints.count()) - np.outer(share, share)) / np.outer(spread, spread)
    free, found = set(range(BITS)), []
    for _ in range(parts):
        part = [min(free)]
        free.discard(part[0])
        while len(part) < BITS // parts:
            best = max(free, key=lambda b: (likeness[b, part].sum(), -b))
            part.append(best)
            free.discard(best)
        found.append(sorted(part))
    return found


def bits_of(value: Column, bits: list[int]) -> Column:
    """The given bits of a number, as a number."""
    each = [F.shiftleft(F.shiftrightunsigned(value, b).bitwiseAND(F.lit(1).cast("bigint")), i) for i, b in enumerate(bits)]
    return reduce(lambda a, b: a.bitwiseOR(b), each)


def allot(counts: np.ndarray, distance: int = MAX_DISTANCE) -> list[int]:
    """The allowed distance of every part, -1 for parts that need no look, at the lowest estimated cost.

    ``counts[p][v]`` is the number of fingerprints with value ``v`` in part ``p``.
    """
    parts, size = counts.shape
    total = distance - parts + 1
    costs = []
    for own in counts.astype(float):
        rings = [own, *[np.zeros(size)] * distance]
        for bit in range(size.bit_length() - 1):
            turned = np.arange(size) ^ (1 << bit)
            rings = [rings[0], *[rings[k] + rings[k - 1][turned] for k in range(1, distance + 1)]]
        probes = np.cumsum([len([*combinations(range(size.bit_length() - 1), k)]) for k in range(distance + 1)])
        costs.append([0.0, *(float(own @ np.sum(rings[: t + 1], 0)) + PROBE_COST * probes[t] * own.sum() for t in range(distance + 1))])
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for (spent, (c, chosen)), t in product(best.items(), range(-1, distance + 1)):
            if spent + t not in step or c + cost[t + 1] < step[spent + t][0]:
                step[spent + t] = (c + cost[t + 1], [*chosen, t])
        best = step
    return best[total][1]


def _near(groups: pa.Array, distance: int) -> pa.Array:
    """For every member of every bucket, the first member that it is linked to through others of the bucket."""
    groups = groups.fill_null([]) if groups.null_count else groups
    values = np.asarray(groups.flatten()).view(np.uint64)
    sizes = pa.compute.list_value_length(groups).to_numpy(zero_copy_only=False).astype(np.int64)
    starts, labels = np.cumsum(sizes) - sizes, values.copy()
    for size in np.unique(sizes[sizes > 1]).tolist():
        same = starts[sizes == size]
        for i in range(0, len(same), step := max(1, (1 << 20) // size**2)):
            at = same[i : i + step, None] + np.arange(size)
            own = values[at]
            near = np.bitwise_count(own[:, :, None] ^ own[:, None, :]) <= distance
            some = near.sum((1, 2)) > size
            if some.any():
                near, at = near[some], at[some]
                label = np.broadcast_to(np.arange(size), at.shape)
                while True:
                    lower = np.where(near, label[:, None, :], size).min(2)
                    if (lower == label).all():
                        break
                    label = lower
                labels[at] = np.take_along_axis(values[at], label, 1)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, labels.view(np.int64))


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, bucket: int = BUCKET) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within the distance of each other.

    Not every close pair gets a link of its own: inside a bucket each
    fingerprint has at most one, which keeps the same groups connected.
    """
    parts = correlated_parts(prints)
    value = F.col("print")
    cells = F.array(*[F.struct(F.lit(i).alias("path"), bits_of(value, p).alias("key")) for i, p in enumerate(parts)])
    counts = np.zeros((PARTS, 2 ** (BITS // PARTS)), np.int64)
    found = prints.select(F.explode(cells).alias("c")).groupBy("c.path", "c.key").count().toPandas()
    counts[found["path"], found["key"]] = found["count"]

    probes = []
    for i, allowed in enumerate(allot(counts, distance)):
        width = len(parts[i])
        flips = [sum(1 << b for b in c) for k in range(allowed + 1) for c in combinations(range(width), k)]
        if flips:
            turned = F.transform(F.from_json(F.lit(str(flips)), "array<bigint>"), lambda x: x.bitwiseXOR(bits_of(value, parts[i])))
            probes.append(F.transform(turned, lambda k: F.struct(F.lit(i).alias("path"), k.alias("key"))))
    rows = prints.select("print", F.explode(F.concat(*probes)).alias("c")).select("print", "c.*")
    rest = {i: [b for b in range(BITS) if b not in p] for i, p in enumerate(parts)}

    settled = []
    while True:
        full = saved(rows.groupBy("path", "key").count().where(F.col("count") > bucket).drop("count"))
        paths = [r["path"] for r in full.select("path").distinct().collect()]
        splits = [p for p in paths if len(rest[p]) > distance]
        if not splits:
            settled.append(rows)
            break
        # The other bits differ in at most ``distance`` places: of distance + 1 blocks of them, one is equal.
        choices = []
        for p in splits:
            for block in (rest[p][i :: distance + 1] for i in range(distance + 1)):
                choices.append((p, len(rest), int(np.array(sum(1 << b for b in block), np.uint64).view(np.int64))))
                rest[len(rest)] = [b for b in rest[p] if b not in block]
        choices = rows.sparkSession.createDataFrame(choices, "path int, next int, block bigint")
        full = full.where(F.col("path").isin(splits))
        settled.append(rows.join(full, ["path", "key"], "left_anti").select("print", "path", "key"))
        crowded = rows.join(full, ["path", "key"], "left_semi").join(F.broadcast(choices), "path")
        inner = F.xxhash64("key", F.col("print").bitwiseAND(F.col("block")))
        rows = saved(crowded.select("print", F.col("next").alias("path"), inner.alias("key")))

    @F.arrow_udf("array<bigint>")
    def joined(groups: pa.Array) -> pa.Array:
        return _near(groups, distance)

    links = []
    for part in settled:
        groups = part.groupBy("path", "key").agg(F.collect_list("print").alias("members")).where(F.size("members") > 1)
        pairs = F.arrays_zip(F.col("members").alias("a"), F.col("firsts").alias("b"))
        linked = F.filter(pairs, lambda p: p["a"] != p["b"])
        links.append(groups.withColumn("firsts", joined(F.col("members"))).select(F.inline(linked)))
    return reduce(DataFrame.union, links)


def near_duplicate_report(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document with its fingerprint, its group and whether it is the one that stays, and its row key.

    A group is everything reachable over fingerprints that differ in at most
    ``distance`` bits.  Its id is its smallest ``doc_id``, and that document
    stays; null ids come last, and of fully repeated rows the one stored first
    stays.  Texts without words, null included, have fingerprint zero.  An
    empty table gives an empty one.  Only ``doc_id`` and ``text`` are read.
    """
    prints = saved(fingerprints(with_row_key(docs), shingle_words))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), *KEY)
    classes = saved(prints.groupBy("print").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("size")))
    roots = components(near_links(classes.select("print"), distance)).withColumnRenamed("node", "print")
    rooted = classes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    groups = saved(rooted.select("print", "size", "root").join(firsts, "root").select("print", "size", "first"))
    first = F.col("first")
    return join_groups(prints, groups, ["print"], "size").select(
        *KEY,
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        first["doc_id"].alias("component_id"),
        ((first[KEY[0]] == F.col(KEY[0])) & (first[KEY[1]] == F.col(KEY[1]))).alias("kept"),
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents with one left of every group of near-duplicates, with all columns."""
    keyed = with_row_key(docs)
    return without_rows(keyed, near_duplicate_report(docs).where(~F.col("kept")))
