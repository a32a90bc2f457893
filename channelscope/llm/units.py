"""Texts as units that tokenizers encode on their own.

A unit is a word with the white space before it. Words recur, so each Python worker
keeps the token ids of those it met, and only new ones are encoded. When they grow too
many, those that one batch alone held are forgotten.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UNITS_KEPT = 400_000
# White space of one byte, and that of two or three bytes as numbers.
WHITE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
WIDE = [int.from_bytes(c.encode()) for c in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))]


def begins(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, whether it is a space or line break after anything but white space."""
    found = np.append(False, ((data[1:] == 32) | (data[1:] == 10)) & ~WHITE[data[:-1]])
    wide = np.flatnonzero(found[3:] & (data[2:-1] >= 128)) + 3
    last = data[wide - 1] | data[wide - 2].astype(np.int64) << 8
    found[wide] = ~(np.isin(last, WIDE) | np.isin(last | data[wide - 3].astype(np.int64) << 16, WIDE))
    return found


def cut(texts: pa.Array, whole: bool = False) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The units of texts with a space before each: how many a text has, which they are, and the distinct ones.

    A unit begins where a space or line break follows anything but white space. NULL and empty
    texts have none. With ``whole`` each text is one unit.
    """
    filled = pc.fill_null(pc.not_equal(texts, ""), False)
    sizes = np.zeros(len(texts), np.int64)
    spaced = pc.binary_join_element_wise("", texts.filter(filled), " ").cast(pa.large_binary())
    if not len(spaced):
        return sizes, np.zeros(0, np.int64), []
    _, offsets, data = spaced.buffers()
    ends = np.frombuffer(offsets, np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    starts = ends
    if not whole:
        first = np.append(begins(np.frombuffer(data, np.uint8)[: ends[-1]]), True)
        first[ends] = True
        starts = np.flatnonzero(first)
    sizes[filled.to_numpy(zero_copy_only=False)] = np.diff(np.searchsorted(starts, ends))
    units = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), data])
    found = units.dictionary_encode()
    return sizes, found.indices.to_numpy(), found.dictionary.to_pylist()


class Units(dict):
    """Numbers of known units. The ids that one or more tokenizers give them lie in one array for each.

    ``encode`` takes new units and returns, for each tokenizer, their ids one after the other and how many each has.
    """

    def __init__(self, encode: Callable[[list[str]], list[tuple[np.ndarray, np.ndarray]]], whole: bool = False) -> None:
        self.encode, self.whole = encode, whole
        self.new: list[bytes] = []
        self.sides: list[tuple[np.ndarray, np.ndarray]] = []
        self.batches = np.zeros(0, np.int32)

    def forget(self, most: int) -> None:
        """Keep the units of several batches, or none if they are more than ``most``."""
        stay = np.flatnonzero(self.batches > 1)
        stay = stay[: len(stay) * (len(stay) <= most)]
        sides = [self.ids_of(stay, side) for side in range(len(self.sides))]
        self.sides = [(ids, np.append(0, np.cumsum(sizes))) for ids, sizes in sides]
        units = list(self)
        self.clear()
        self.update((units[old], number) for number, old in enumerate(stay.tolist()))
        self.batches = np.ones(len(stay), np.int32)

    def __missing__(self, unit: bytes) -> int:
        self[unit] = number = len(self)
        self.new.append(unit)
        return number

    def of(self, texts: pa.Array, kept: int = UNITS_KEPT) -> tuple[np.ndarray, np.ndarray]:
        """How many units each text has, and the numbers of all units in a row. About ``kept`` units stay for later texts."""
        if len(self) > kept:
            self.forget(kept // 2)
        sizes, which, distinct = cut(texts, self.whole)
        numbers = np.fromiter(map(self.__getitem__, distinct), np.int64, len(distinct))
        if self.new:
            encoded = self.encode([unit.decode() for unit in self.new])
            ends = [np.cumsum(n) for _, n in encoded]
            before = self.sides or [(ids[:0], np.zeros(1, np.int64)) for ids, _ in encoded]
            self.sides = [
                (np.concatenate([old, ids]), np.concatenate([old_ends, old_ends[-1] + end]))
                for (old, old_ends), (ids, _), end in zip(before, encoded, ends)
            ]
            self.batches = np.append(self.batches, np.zeros(len(self.new), np.int32))
            self.new = []
        self.batches[numbers] += 1
        return sizes, numbers[which]

    def ids_of(self, numbers: np.ndarray, side: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ids of units, one after the other, and how many each unit has."""
        if not len(numbers):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        ids, ends = self.sides[side]
        starts = ends[numbers]
        sizes = ends[numbers + 1] - starts
        return ids[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes
