"""Ragged arrays of text units, shared by the two tokenizers.

A batch of texts becomes one list of distinct units (a word with the white
space before it) and one array that says which unit stands where.  Work on
units is then done once however often they occur.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa

#: Unicode white space, as the pattern languages of the tokenizers define it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

#: Between two units: after the first of these characters.
GAP = re.compile(f"[^{WHITE}][{WHITE}]")

#: Runs that are copied at once.
GATHERED = 1 << 18


def numbering() -> defaultdict[str, int]:
    """A dictionary that numbers its keys in the order in which they are first asked for."""
    return defaultdict(count().__next__)


def distinct(places: np.ndarray) -> np.ndarray:
    """The sorted distinct values of an array."""
    places = np.sort(places)
    return places[np.append(True, places[1:] != places[:-1])[: len(places)]]


def pieces(texts: pa.Array, size: int, gap: re.Pattern = GAP) -> Iterator[tuple[np.ndarray, list[str]]]:
    """All texts in pieces of about ``size`` characters, each with the number of the text behind every part.

    Short texts share a piece.  Longer ones are cut after the first character of a gap.
    """
    owners, parts, length = [], [], 0
    for i, text in enumerate(texts):
        text, at = text.as_py() or "", 0
        while at < len(text):
            cut = gap.search(text, at + size) if len(text) - at > size else None
            end = cut.start() + 1 if cut else len(text)
            owners.append(i)
            parts.append(text[at:end])
            length, at = length + end - at, end
            if length >= size:
                yield np.array(owners), parts
                owners, parts, length = [], [], 0
    if parts:
        yield np.array(owners), parts


def unit_index(texts: list[str], known: defaultdict[str, int], split=UNIT.findall) -> tuple[np.ndarray, np.ndarray]:
    """The number of the unit at each place of the texts, and where each text ends; ``known`` numbers the units."""
    places, sizes = [np.empty(0, np.int32)], []
    for text in texts:
        units = split(text)
        places.append(np.fromiter(map(known.__getitem__, units), np.int32, len(units)))
        sizes.append(len(units))
    return np.concatenate(places), np.cumsum(sizes, dtype=np.int64)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i] : starts[i] + lengths[i]]`` for each i of ``which``, end to end."""
    found, at = np.empty(lengths[which].sum(), values.dtype), 0
    for i in range(0, len(which), GATHERED):
        part = which[i : i + GATHERED]
        sizes = lengths[part]
        shift = np.repeat(starts[part] - (np.cumsum(sizes) - sizes), sizes)
        shift += np.arange(len(shift))
        found[at : (at := at + len(shift))] = values[shift]
    return found


def totals(lengths: np.ndarray, which: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The summed lengths of each group of runs; ``ends`` says where in ``which`` each group ends."""
    return np.diff(np.append(0, np.cumsum(lengths[which]))[ends], prepend=0)


class Runs:
    """Runs of values by number, which can be added to."""

    def __init__(self, dtype: type):
        self.values = np.empty(0, dtype)
        self.starts = self.lengths = np.empty(0, np.int64)

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        """Add runs that lie end to end."""
        self.starts = np.append(self.starts, len(self.values) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.values = np.append(self.values, values.astype(self.values.dtype))

    def take(self, which: np.ndarray) -> np.ndarray:
        """The runs with the given numbers, end to end."""
        return gather(self.values, self.starts, self.lengths, which)

    def sizes(self, which: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How many values each group of runs has; ``ends`` says where in ``which`` each group ends."""
        return totals(self.lengths, which, ends)
