"""Byte-level BPE: encode texts to token ids by merge replay, and decode ids to bytes.

Texts pass through in pieces of bounded size.  The pre-tokens that a worker has
not met before are laid end to end.  An inverted index from merge rank to the
positions of its pairs then replays the merges in rank order, each over all its
positions at once; only the pairs next to a merged one are looked up again and
added to the index.  Workers remember the result, so frequent pre-tokens are
merged once and not in every piece.
"""

from __future__ import annotations

import base64
import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.ragged import Runs, distinct, gather, numbering, pieces, unit_index

#: How a text is cut into pre-tokens before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.iinfo(np.int64).max

#: Characters of text that a worker takes at once.  Of these up to a quarter may be new words whose
#: merges are replayed together, and a 32nd is how many words it remembers.  More takes less time and
#: more memory: 700 MB a worker for this number, 400 MB for a quarter of it.
AT_ONCE = 1 << 24


@dataclass
class MergeTable:
    """The tokens of a vocabulary by id; the id is also the rank of the merge that makes it."""

    tokens: list[bytes]
    pattern: str = SPLIT_PATTERN
    at_once: int = AT_ONCE

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> MergeTable:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        return cls(tokens, pattern)

    @cached_property
    def ids(self) -> dict[bytes, int]:
        return {token: i for i, token in enumerate(self.tokens) if token}

    @cached_property
    def split(self):
        return regex.compile(self.pattern).findall

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.ids[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens that joins to a third, as sorted keys, and the rank of that one."""
        found = {}
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    found[left * (len(self.tokens) + 1) + right] = rank
        keys = np.array(sorted(found), np.int64)
        return np.append(keys, NONE), np.array([*(found[k] for k in keys.tolist()), NONE], np.int64)

    @cached_property
    def flat(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all tokens end to end, where each begins, and its length."""
        lengths = np.array([len(t) for t in self.tokens], np.int32)
        return np.frombuffer(b"".join(self.tokens), np.uint8), np.cumsum(lengths) - lengths, lengths

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, ranks = self.pairs
        wanted = left * (len(self.tokens) + 1) + right
        at = np.searchsorted(keys, wanted)
        return np.where(keys[at] == wanted, ranks[at], NONE)

    def merge_one(self, word: bytes) -> list[int]:
        """Merge the lowest-ranked pair, the leftmost first, until none is left."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.ids.get(a + b, NONE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NONE:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ids[p] for p in parts]

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words end to end, and how many each word has."""
        lengths = np.array([len(w) for w in words], np.int64)
        n, ends = int(lengths.sum()), np.cumsum(lengths)
        word_at = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        # Place n stands for "outside the word": it never forms a pair.
        ids = np.append(self.byte_ids[np.frombuffer(b"".join(words), np.uint8)], len(self.tokens))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends[lengths > 0] - 1] = n
        before[(ends - lengths)[lengths > 0]] = n
        rank_at = np.append(self.rank(ids[:n], ids[after[:n]]), NONE)
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def add(places: np.ndarray) -> None:
            ranks = rank_at[places]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            places = places[: np.searchsorted(ranks, NONE)]
            if len(places):
                starts = np.flatnonzero(np.diff(ranks[: len(places)], prepend=-1)).tolist()
                for a, b in zip(starts, [*starts[1:], len(places)]):
                    rank = int(ranks[a])
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(queue, rank)
                    index[rank].append(places[a:b])

        add(np.arange(n, dtype=np.int32))
        early = []
        while queue:
            rank = heapq.heappop(queue)
            lists = index.pop(rank)
            places = lists[0] if len(lists) == 1 else distinct(np.concatenate(lists))
            places = places[rank_at[places] == rank]
            if len(places) > 1 and (linked := after[places[:-1]] == places[1:]).any():
                # Pairs that share a token: of each chain every second one merges, from the left.
                k = np.arange(len(places))
                first = np.maximum.accumulate(np.where(np.append(True, ~linked), k, 0))
                places = places[(k - first) % 2 == 0]
            if not len(places):
                continue
            gone = after[places]
            right = after[gone]
            ids[places], ids[gone], rank_at[gone] = rank, -1, NONE
            after[places], before[right] = right, places
            left = before[places]
            rank_at[places] = self.rank(ids[places], ids[right])
            inner = left != n
            left = left[inner]
            rank_at[left] = self.rank(ids[left], ids[after[left]])
            touched = distinct(np.concatenate([left, places]))
            if (sooner := rank_at[touched] < rank).any():
                early.append(word_at[touched[sooner]])
            add(touched)
        live = ids[:n] >= 0
        counts = np.bincount(word_at[live], minlength=len(words))
        ids = ids[:n][live]
        if early:
            # A merge made a pair of lower rank: here the order within the word decides.
            starts, parts = np.cumsum(counts) - counts, {}
            for w in np.unique(np.concatenate(early)).tolist():
                parts[w] = self.merge_one(words[w])
            all_ids = [parts.get(w, ids[s : s + c]) for w, (s, c) in enumerate(zip(starts.tolist(), counts.tolist()))]
            counts = np.array([len(x) for x in all_ids], np.int64)
            ids = np.concatenate([np.asarray(x, np.int64) for x in all_ids])
        return ids, counts

    def forget(self) -> None:
        """Start with no units and no pre-tokens known."""
        self.units, self.words = numbering(), numbering()
        self.unit_ids, self.word_ids = Runs(np.int32), Runs(np.int32)

    def pre_tokens(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of the pre-token at each place of all units, and how many each unit has."""
        # Words behind a space split the same way end to end as alone, and in one call.
        inner = np.fromiter((u[0] == " " and not u[-1].isspace() for u in units), bool, len(units))
        order = np.argsort(~inner, kind="stable")
        joined = "".join(compress(units, inner))
        parts = self.split(joined)
        for i in order[np.count_nonzero(inner) :].tolist():
            parts += self.split(units[i])
        flat = np.fromiter(map(self.words.__getitem__, parts), np.int64, len(parts))
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        begun = np.searchsorted(np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))), np.cumsum(lengths[order])) + 1
        sizes = np.empty(len(units), np.int64)
        sizes[order] = np.diff(begun, prepend=0)
        starts = np.empty(len(units), np.int64)
        starts[order] = begun - sizes[order]
        return gather(flat, starts, sizes, np.arange(len(units))), sizes

    def learn(self, units: list[str]) -> None:
        """Add the token ids of units that are new, so many at a time that memory stays bounded."""
        lot = np.cumsum(np.fromiter(map(len, units), np.int64, len(units))) // (self.at_once // 4)
        cuts = [*np.flatnonzero(np.diff(lot, prepend=-1)).tolist(), len(units)]
        for a, b in zip(cuts, cuts[1:]):
            self.learn_lot(units[a:b])

    def learn_lot(self, units: list[str]) -> None:
        seen = len(self.words)
        places, sizes = self.pre_tokens(units)
        words = [w.encode() for w in islice(self.words, seen, None)]
        # A pre-token that is a token itself needs no merging.
        whole = np.array([self.ids.get(w, -1) for w in words], np.int64)
        ids, counts = self.replay([w if i < 0 else b"" for w, i in zip(words, whole.tolist())])
        starts = np.where(whole >= 0, len(ids) + np.arange(len(words)), np.cumsum(counts) - counts)
        counts = np.where(whole >= 0, 1, counts)
        self.word_ids.add(gather(np.concatenate([ids, whole]), starts, counts, np.arange(len(words))), counts)
        self.unit_ids.add(self.word_ids.take(places), self.word_ids.sizes(places, np.cumsum(sizes)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of every text; none for null."""
        found, lengths = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        for owners, piece in pieces(texts, size=self.at_once):
            if not hasattr(self, "units") or len(self.units) > self.at_once // 32:
                self.forget()
            seen = len(self.units)
            places, ends = unit_index(piece, self.units)
            self.learn([*islice(self.units, seen, None)])
            found.append(self.unit_ids.take(places))
            np.add.at(lengths, owners, self.unit_ids.sizes(places, ends))
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), np.concatenate(found))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of every list of token ids; none for null."""
        data, starts, lengths = self.flat
        ids = ids.fill_null([]) if ids.null_count else ids
        which = np.asarray(ids.flatten())
        sizes = np.append(0, np.cumsum(pa.compute.list_value_length(ids).to_numpy(zero_copy_only=False)))
        offsets = np.append(0, np.cumsum(lengths[which], dtype=np.int32))[sizes].astype(np.int32)
        found = gather(data, starts, lengths, which)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(found)])


class BytePairCodec:
    """Column functions that encode texts and decode token ids by one vocabulary.

    The vocabulary is read here, on the driver, and broadcast as a plain list;
    its size does not depend on the data.  Each worker process builds its merge
    table once.  Special tokens are ordinary text.  Null, empty and repeated
    texts are encoded like any other, null as an empty one; an empty table
    gives an empty result.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN, at_once: int = AT_ONCE):
        tokens = MergeTable.read(path).tokens
        self._kept = spark.sparkContext.broadcast({"tokens": tokens, "pattern": pattern, "at_once": at_once})

    def encode(self, text: Column) -> Column:
        """Token ids of a text as an array of integers; null counts as an empty text."""
        kept = self._kept

        @F.arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return merge_table(kept.value).encode(texts)

        return encode_texts(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; null counts as no tokens."""
        kept = self._kept

        @F.arrow_udf("binary")
        def decode_ids(ids: pa.Array) -> pa.Array:
            return merge_table(kept.value).decode(ids)

        return decode_ids(ids)


def merge_table(kept: dict) -> MergeTable:
    """The merge table of a broadcast vocabulary, built once in each process and kept beside it."""
    if "table" not in kept:
        kept["table"] = MergeTable(kept["tokens"], kept["pattern"], kept["at_once"])
    return kept["table"]
