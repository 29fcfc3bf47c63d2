"""How the tokens of two vocabularies line up on the same texts.

Both tokenizations of a text are lists of byte offsets at which tokens end.
The shorter list is looked up in the longer one by galloping: steps that double
find a window, and binary search the place in it.  Common ends cut the tokens
into groups, and differences of ranks say which tokens overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.byte_pairs import SPLIT_PATTERN, MergeTable
from crashlens.llm.ragged import WHITE, Runs, gather, numbering, pieces, totals, unit_index
from crashlens.llm.rows import saved

#: Between two words that both tokenizers treat on their own: a space after a letter or sign, but not at the very end.
SPACE_BETWEEN = re.compile(rf" (?<=[^{WHITE}] )(?!\Z)")

#: Where long texts are cut: before such a space.
BEFORE_SPACE = re.compile(rf"[^{WHITE}] (?!\Z)")

#: A worker remembers the ids of about so many words (100 MB), then starts anew.
REMEMBERED = 300_000

#: Characters that are aligned at once.
PIECE = 1 << 20

#: Every so many places are looked up first; the others gallop from there.
STRIDE = 16

COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: The first row of a batch lists its distinct pairs (id in A times 2^32, plus id in B) and how many
#: documents link them.  Every row says which of them it links, as differences between their places in that list, and how often.
ALIGNED = f"{COUNTS}, batch long, steps array<int>, times array<int>, pairs array<long>, docs array<int>"


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For every value of a sorted array how many values of another one are smaller."""
    if len(short) <= 1:
        return np.searchsorted(long, short)
    low = np.repeat(gallop(short[::STRIDE], long), STRIDE)[: len(short)]
    # Below ``low`` all values are smaller.  Double the step until a value is not.
    high, open_, step = low.copy(), np.arange(len(short)), 1
    while len(open_):
        at = high[open_]
        inside = at < len(long)
        inside[inside] = long[at[inside]] < short[open_[inside]]
        open_ = open_[inside]
        low[open_] = high[open_] + 1
        high[open_] += step
        step *= 2
    high = np.minimum(high, len(long))
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        smaller = long[middle] < short[open_]
        low[open_[smaller]] = middle[smaller] + 1
        high[open_[~smaller]] = middle[~smaller]
        open_ = open_[low[open_] < high[open_]]
    return low


def align(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The places at which two sorted lists of ends agree, in each list, and all pairs of tokens that overlap."""
    if len(a) > len(b):
        common_b, common_a, links_b, links_a = align(b, a)
        return common_a, common_b, links_a, links_b
    rank = gallop(a, b)
    hit = b[np.minimum(rank, len(b) - 1)] == a if len(b) else np.zeros(0, bool)
    # A token overlaps what lies between the end before it and its own.
    first = np.append(0, (rank + hit)[:-1])[: len(a)]
    sizes = rank - first + 1
    links_a = np.repeat(np.arange(len(a)), sizes)
    links_b = np.arange(len(links_a)) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    return np.flatnonzero(hit), rank[hit], links_a, links_b


class Vocabularies:
    """A byte-level vocabulary (A) and one of pieces that adds a space before the text (B)."""

    def __init__(self, tokens: list[bytes], model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=MergeTable(tokens).ids, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        made = range(self.b.get_piece_size())
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        self.bytes_a, self.bytes_b = self._flat(tokens), self._flat([piece(i) for i in made])
        self.sizes = len(tokens), len(made)
        #: Every id as text, with the sign that can follow it.
        self.names = [f"{i}{sign}" for i in range(max(self.sizes)) for sign in ",|;"]
        self.forget()

    def forget(self) -> None:
        """Start with no words known."""
        self.words, self.same = numbering(), np.empty(0, bool)
        self.ids_a, self.ids_b = Runs(np.int32), Runs(np.int32)

    @staticmethod
    def _flat(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(t) for t in tokens], np.int64)
        return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths

    def learn(self, words: list[str]) -> None:
        """Add the ids of words that are new, and whether both vocabularies give them back byte by byte."""
        a = [self.a.encode_ordinary(f" {w}") for w in words]
        b = self.b.encode(words, num_threads=1)
        same = np.ones(len(words), bool)
        for ids, flat, known in ((a, self.bytes_a, self.ids_a), (b, self.bytes_b, self.ids_b)):
            which, sizes = np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))
            joined, ends = gather(*flat, which).tobytes(), totals(flat[2], which, np.cumsum(sizes)).cumsum().tolist()
            same &= [joined[s:e] == f" {w}".encode() for s, e, w in zip([0, *ends], ends, words)]
            known.add(which, sizes)
        self.same = np.append(self.same, same)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which texts both vocabularies give back byte by byte; of those the ids in A and B, and how many each has."""
        if len(self.words) > REMEMBERED:
            self.forget()
        seen = len(self.words)
        places, ends = unit_index([t[1:] for t in texts], self.words, SPACE_BETWEEN.split)
        if new := [*islice(self.words, seen, None)]:
            self.learn(new)
        same = totals(~self.same, places, ends) == 0
        places = places[np.repeat(same, np.diff(ends, prepend=0))]
        ends = np.cumsum(np.diff(ends, prepend=0)[same])
        return same, self.ids_a.take(places), self.ids_a.sizes(places, ends), self.ids_b.take(places), self.ids_b.sizes(places, ends)

    def group_texts(self, a: np.ndarray, b: np.ndarray, common_a: np.ndarray, common_b: np.ndarray) -> np.ndarray:
        """Numbers of ``names`` that spell out the groups: the ids of A, then those of B."""
        spelled = np.empty(len(a) + len(b), np.int32)
        group_a = np.searchsorted(common_a, np.arange(len(a)))
        group_b = np.searchsorted(common_b, np.arange(len(b)))
        signs_a, signs_b = np.zeros(len(a), np.int32), np.zeros(len(b), np.int32)
        signs_a[common_a], signs_b[common_b] = 1, 2
        spelled[np.arange(len(a)) + np.append(0, common_b + 1)[group_a]] = 3 * a + signs_a
        spelled[np.arange(len(b)) + common_a[group_b] + 1] = 3 * b + signs_b
        return spelled


def align_batch(batch: pa.RecordBatch, words: Vocabularies, number: int) -> pa.Table:
    """One row for every document of a batch; see ALIGNED."""
    n, (size_a, size_b) = len(batch), words.sizes
    sums = np.zeros((4, n), np.int64)
    digests, broken = {}, set()
    keys, times = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for owners, texts in pieces(batch.column("text"), PIECE, BEFORE_SPACE):
        same, a, n_a, b, n_b = words.encode(texts)
        broken |= {*owners[~same].tolist()}
        owners = owners[same]
        if not len(owners):
            continue
        common_a, common_b, links_a, links_b = align(np.cumsum(words.bytes_a[2][a]), np.cumsum(words.bytes_b[2][b]))
        owner_a = np.repeat(owners, n_a)
        for total, found in zip(sums, (owner_a, np.repeat(owners, n_b), owner_a[common_a], owner_a[links_a])):
            total += np.bincount(found, minlength=n)
        spelled = words.group_texts(a, b, common_a, common_b)
        ends = np.cumsum(n_a + n_b).tolist()
        for owner, s, e in zip(owners.tolist(), [0, *ends], ends):
            # Every group ends in a semicolon but the last of a document.
            text = "".join(map(words.names.__getitem__, spelled[s:e].tolist()))[:-1]
            if owner in digests:
                digests[owner].update(f";{text}".encode())
            else:
                digests[owner] = sha256(text.encode())
        found = np.unique((owner_a[links_a] * size_a + a[links_a]) * size_b + b[links_b], return_counts=True)
        keys.append(found[0])
        times.append(found[1])
    keys, at = np.unique(np.concatenate(keys), return_inverse=True)
    times = np.bincount(at, np.concatenate(times), len(keys)).astype(np.int32)
    owners, pairs = np.divmod(keys, size_a * size_b)
    if broken:
        # Such a document has no tokens at all, so the other parts of its text don't count either.
        sums[:, [*broken]] = 0
        whole = ~np.isin(owners, [*broken])
        owners, pairs, times = owners[whole], pairs[whole], times[whole]
    known, places, docs = np.unique(pairs, return_inverse=True, return_counts=True)
    starts = np.searchsorted(owners, np.arange(n + 1))
    steps = np.diff(places, prepend=0)
    begun = starts[:-1][np.diff(starts) > 0]
    steps[begun] = places[begun]
    known = known // size_b << 32 | known % size_b
    cut = lambda values, ends: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
    once = np.append(0, np.full(n, len(known)))
    hashes = ["" if i in broken or i not in digests else digests[i].hexdigest() for i in range(n)]
    columns = [batch.column("doc_id"), *sums, hashes, np.full(n, number), cut(steps.astype(np.int32), starts),
               cut(times, starts), cut(known, once), cut(docs.astype(np.int32), once)]
    return pa.table(columns, [c.split()[0] for c in ALIGNED.split(", ")])


def with_counts(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add to each document of a batch what its pairs count in the whole corpus."""
    count, best = np.zeros((2, len(pairs)), np.int64)
    count[pairs["place"].to_numpy()], best[pairs["place"].to_numpy()] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    steps = docs["steps"].combine_chunks()
    sizes = steps.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(docs)), sizes)
    run = np.cumsum(steps.flatten().to_numpy(), dtype=np.int64)
    before = np.append(0, run)[np.cumsum(sizes) - sizes]
    place, times = run - before[owner], docs["times"].combine_chunks().flatten().to_numpy()
    # Whole numbers are summed as such; a float would lose digits.
    sums = [np.diff(np.append(0, np.cumsum(times * x[place]))[np.append(0, np.cumsum(sizes))]) for x in (best, count)]
    names = [c.split()[0] for c in COUNTS.split(", ")]
    return pa.table([*docs.select(names).columns, *sums], [*names, "n_best", "count_sum"])


def alignment_report(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Every document with its tokens in both vocabularies, their groups, and how usual its links are.

    A link is a pair of tokens, one of each vocabulary, that overlap.  Its
    count is the number of documents that have it.  ``n_best`` says how many
    links of a document are the most usual ones of their A token, and
    ``count_sum`` adds up all counts.  A null or empty text, and one that a
    vocabulary does not give back byte by byte, has no tokens.  Repeated rows
    count each on their own; an empty table gives an empty result.
    """
    with open(model_path, "rb") as file:
        kept = docs.sparkSession.sparkContext.broadcast({"tokens": MergeTable.read(ranks_path).tokens, "model": file.read()})

    def align_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each process loads the vocabularies once and keeps them beside the broadcast files.
        if "words" not in kept.value:
            kept.value["words"] = Vocabularies(kept.value["tokens"], kept.value["model"])
        first = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(batches):
            if len(batch):
                yield from align_batch(batch, kept.value["words"], first + i).to_batches()

    text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text"))
    aligned = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).mapInArrow(align_all, ALIGNED))
    pairs = aligned.where(F.size("pairs") > 0).select("batch", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "of"))
    pairs = pairs.select(F.col("batch").alias("at"), "place", "of.pairs", "of.docs")
    counts = pairs.groupBy("pairs").agg(F.sum("docs").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pairs", 32)))
    counts = counts.withColumn("best", (F.col("count") == highest).cast("int"))
    used = pairs.join(counts, "pairs").select("at", "place", "count", "best")
    found = aligned.drop("pairs", "docs").groupBy("batch").cogroup(used.groupBy("at"))
    return found.applyInArrow(with_counts, f"{COUNTS}, n_best long, count_sum long")
