"""Token counts under a word-level BPE vocabulary, by rank-synchronous merging.

The distinct pre-tokens of a batch are held as one ragged array.  In every
round each sequence applies its own lowest-ranked pair, all sequences at the
same time; sequences without a pair left drop out, and the symbols that
survive are counted.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.ragged import WHITE, distinct, numbering, totals, unit_index

NONE = np.iinfo(np.int64).max

#: How a lower-cased word without white space is cut into pre-tokens.
SPLIT_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+"

#: Separators that str.split() takes for white space and the vocabulary does not.
CONTROL = re.compile("[\x1c-\x1f]")
WORD = re.compile(f"[^{WHITE}]+")


def byte_letters() -> list[str]:
    """The character that stands for each byte: itself where it prints, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordMerges:
    """The merges of a vocabulary file in the JSON format of the tokenizers library."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = [t["content"] for t in spec.get("added_tokens", ())]

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted pair keys with the rank of each merge and the symbol it makes."""
        v = self.vocabulary
        rows = {v[a] * len(v) + v[b]: (rank, v[a + b]) for rank, (a, b) in reversed([*enumerate(self.merges)])}
        keys = sorted(rows)
        ranks, made = zip(*(rows[k] for k in keys)) if keys else ((), ())
        return np.array([*keys, NONE]), np.array([*ranks, NONE]), np.array([*made, -1])

    @cached_property
    def symbols(self) -> tuple[np.ndarray, np.ndarray]:
        """The symbol of each byte inside a word, and at its end."""
        letters = byte_letters()
        return tuple(np.array([self.vocabulary[x + end] for x in letters]) for end in ("", self.suffix))

    @cached_property
    def split(self):
        return regex.compile(SPLIT_PATTERN).findall

    @cached_property
    def split_special(self):
        return re.compile("|".join(map(re.escape, self.special)) or r"(?!)").split

    def words(self, text: str) -> list[str]:
        """The words of a text as it stands, and for each special token in it one word: its name."""
        if not any(s in text for s in self.special):
            return text.split() if not CONTROL.search(text) else WORD.findall(text)
        parts = self.split_special(text)
        return [w for p in parts for w in WORD.findall(p)] + [self.special[0]] * (len(parts) - 1)

    def normal(self, word: str) -> str:
        word = unicodedata.normalize("NFC", word)
        return word.lower() if "Σ" not in word else "".join(map(str.lower, word))

    def surviving(self, words: list[bytes]) -> np.ndarray:
        """How many symbols are left of each word once no pair merges."""
        inside, last = self.symbols
        keys, ranks, made = self.pairs
        size = len(self.vocabulary)
        counts = np.array([len(w) for w in words], np.int64)
        result = counts.copy()
        data = np.frombuffer(b"".join(words), np.uint8)
        ids, word = inside[data], np.repeat(np.arange(len(words)), counts)
        if not len(ids):
            return result
        final = np.cumsum(counts)[counts > 0] - 1
        ids[final] = last[data[final]]

        def lookup(at: np.ndarray) -> np.ndarray:
            """Where the pair that begins at each place stands in the merge table."""
            right = np.minimum(at + 1, len(ids) - 1)
            wanted = np.where((word[right] == word[at]) & (right > at), ids[at] * size + ids[right], NONE - 1)
            found = np.searchsorted(keys, wanted)
            return np.where(keys[found] == wanted, found, len(keys) - 1)

        pair = lookup(np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            rank = ranks[pair]
            sizes = np.diff(np.append(starts, len(ids)))
            lowest = np.minimum.reduceat(rank, starts)
            live = np.repeat(lowest < NONE, sizes)
            if not live.all():
                result[word[starts]] = sizes
                ids, word, pair, rank = ids[live], word[live], pair[live], rank[live]
                lowest, sizes = lowest[lowest < NONE], sizes[lowest < NONE]
                if not len(ids):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # Pairs that share a symbol: of each chain every second one merges, from the left.
            k = np.arange(len(at))
            first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, k, 0))
            at = at[(k - first) % 2 == 0]
            ids[at] = made[pair[at]]
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            moved = at - np.arange(len(at))
            ids, word, pair = ids[stays], word[stays], pair[stays]
            touched = distinct(np.concatenate([moved, np.maximum(moved - 1, 0)]))
            pair[touched] = lookup(touched)
        return result

    def count(self, texts: pa.Array) -> pa.Array:
        units = numbering()
        places, ends = unit_index([t.as_py() or "" for t in texts], units, self.words)
        known = numbering()
        special = set(self.special)
        parts = [[-1] if u in special else [known[p] for p in self.split(self.normal(u))] for u in units]
        counts = np.append(self.surviving([p.encode() for p in known]), 1)
        left = counts.tolist()
        sizes = np.array([sum([left[i] for i in p]) for p in parts], np.int64)
        return pa.array(totals(sizes, places, ends), pa.int64())


class TokenCounter:
    """Counts the tokens of texts by one vocabulary file, read on the driver and broadcast.

    Special strings inside a text count as one token each, and none are added.
    Null, empty and repeated texts are counted like any other.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self._kept = spark.sparkContext.broadcast({"spec": json.load(file)})

    def count(self, text: Column) -> Column:
        """Number of tokens of a text; null counts as an empty text."""
        kept = self._kept

        @F.arrow_udf("bigint")
        def count_tokens(texts: pa.Array) -> pa.Array:
            # The merge table is built once in each process and kept beside the broadcast file.
            if "merges" not in kept.value:
                kept.value["merges"] = WordMerges(kept.value["spec"])
            return kept.value["merges"].count(texts)

        return count_tokens(text)
