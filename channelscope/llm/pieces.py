"""Encoding text with merge-type SentencePiece vocabularies, and decoding it.

A text is cut where no merge can cross: before the white space between words, if it
begins with a space or a line break. Each distinct unit is then merged with an agenda
of adjacent symbol pairs, best score first and leftmost among equals. The new units of
a batch are merged side by side: each round takes the best pair of every unit. Units
recur, so each Python worker keeps the latest ones. Every new unit is encoded by the
sentencepiece library as well, and a difference stops the job.
"""

from __future__ import annotations

import re
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from channelscope.llm.units import UNITS_KEPT, Units

SPACE = "▁"
NORMAL, BYTE = 1, 6
# Units merged side by side at a time, and the length up to which they are.
SIDE_BY_SIDE, LONG = 50_000, 100


def within_words(spec) -> bool:
    """Whether a model merges, falls back to bytes, leaves texts as they are, and has no piece that goes on after a word."""
    norm, types = spec.normalizer_spec, [p.type for p in spec.pieces]
    return (
        spec.trainer_spec.model_type == 2 and types.count(BYTE) == 256 and norm.name == "identity"
        and not norm.remove_extra_whitespaces and norm.add_dummy_prefix and not set(types) - {NORMAL, 2, 3, BYTE}
        and not any(SPACE in p.piece.lstrip(SPACE) or "\n" in p.piece for p in spec.pieces if p.type == NORMAL)
    )


class Vocabulary:
    """Pieces, scores and the agenda of one model file."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.scores = [p.score for p in spec.pieces]
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.spelled = [self.spelling(p) for p in spec.pieces]
        if not within_words(spec):
            raise ValueError("not a merge vocabulary with byte fallback whose pieces stay within words")

        self.set_pairs()

    def set_pairs(self) -> None:
        """Lay out all pairs of pieces that join to a piece, for lookups of many pairs at once."""
        pairs = sorted(
            (self.ids[p[:i]] * len(self.scores) + self.ids[p[i:]], joined)
            for p, joined in self.ids.items() for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids
        )
        order = {score: rank for rank, score in enumerate(sorted(set(self.scores), reverse=True))}
        # The last entry stands for pairs that join to nothing.
        self.pairs = np.array([pair for pair, _ in pairs] + [np.iinfo(np.int64).max])
        self.joined = np.array([joined for _, joined in pairs] + [-1])
        self.ranks = np.array([order[self.scores[joined]] for _, joined in pairs] + [len(order)])
        self.characters = np.full(0x110000, -1)
        # Characters of one byte that are no pieces, such as line breaks, are that byte's piece and join nothing.
        self.characters[:128] = [self.bytes[b] for b in range(128)]
        for p, i in self.ids.items():
            if len(p) == 1:
                self.characters[ord(p)] = i

    @staticmethod
    def spelling(piece) -> bytes:
        """What a piece stands for in decoded text."""
        if piece.type == BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        return {2: " ⁇ ", 3: ""}.get(piece.type, piece.piece.replace(SPACE, " ")).encode()

    def merge(self, unit: str) -> list[int]:
        """Piece ids of one unit: merge the best-scored adjacent pair until none is a piece."""
        symbols = list(unit)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))

        def pair(left: int, right: int):
            joined = symbols[left] + symbols[right]
            found = self.ids.get(joined)
            return found is not None and (-self.scores[found], left, right, joined)

        agenda = [p for i in range(len(symbols) - 1) if (p := pair(i, i + 1))]
        heapify(agenda)
        while agenda:
            _, left, right, joined = heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = right = after[right]
            if right < len(symbols):
                before[right] = left
                if p := pair(left, right):
                    heappush(agenda, p)
            if before[left] >= 0 and (p := pair(before[left], left)):
                heappush(agenda, p)
        ids: list[int] = []
        for s in filter(None, symbols):
            found = self.ids.get(s)
            ids += [found] if found is not None else [self.bytes[b] for b in s.encode()]
        return ids

    def places(self, symbols: np.ndarray, owners: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the pairs that begin ``at`` stand among all pairs; the last place if nowhere."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] * len(self.scores) + symbols[after]
        place = np.searchsorted(self.pairs, pair)
        known = (self.pairs[place] == pair) & (owners[at] == owners[after]) & (at < after)
        return np.where(known, place, len(self.pairs) - 1)

    def merge_all(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of many units, one after the other, and how many each has.

        Long units, and those with characters that are no pieces, are merged one by one.
        """
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        symbols = self.characters[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)]
        together = (np.minimum.reduceat(symbols, np.cumsum(lengths) - lengths) >= 0) & (lengths <= LONG)
        alone = [(u, self.merge(units[u])) for u in np.flatnonzero(~together)]
        done = [(np.full(len(ids), u), np.array(ids)) for u, ids in alone]
        owners = np.repeat(np.arange(len(units)), lengths)
        symbols, owners = symbols[together[owners]], owners[together[owners]]
        places = self.places(symbols, owners, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.diff(owners, prepend=-1))
            best = np.minimum.reduceat(self.ranks[places] << 32 | np.arange(len(symbols)), first)
            merges = best >> 32 < self.ranks[-1]
            stay = np.repeat(merges, np.diff(first, append=len(symbols)))
            done.append((owners[~stay], symbols[~stay]))
            at = best[merges] & 0xFFFFFFFF
            symbols[at] = self.joined[places[at]]
            stay[at + 1] = False
            at = np.cumsum(stay)[at] - 1
            symbols, owners, places = symbols[stay], owners[stay], places[stay]
            for changed in (at, at[at > 0] - 1):
                places[changed] = self.places(symbols, owners, changed)
        owners, ids = (np.concatenate(parts) for parts in zip(*done))
        return ids[np.argsort(owners, kind="stable")].astype(np.int32), np.bincount(owners, minlength=len(units))


    def encode(self, units: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Piece ids of units and how many each has, held against the library."""
        done = [self.merge_checked(units[at : at + SIDE_BY_SIDE]) for at in range(0, len(units), SIDE_BY_SIDE)]
        return [tuple(map(np.concatenate, zip(*done)))]

    def merge_checked(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = self.merge_all([u.replace(" ", SPACE) for u in units])
        expected = encode_units(self.library, units)
        if ids.tolist() != list(chain.from_iterable(expected)) or sizes.tolist() != [*map(len, expected)]:
            own = np.split(ids, np.cumsum(sizes)[:-1])
            wrong = next(u for u, o, e in zip(units, own, expected) if o.tolist() != e)
            raise ValueError(f"unit {wrong!r} is encoded otherwise by the library")
        return ids, sizes


def encode_units(library: sentencepiece.SentencePieceProcessor, units: list[str]) -> list[list[int]]:
    """What the library makes of units that begin with a space or a line break.

    It puts a space before every text; a line break keeps a unit without one apart from it.
    """
    spaced = [u[0] == " " != u for u in units]
    encoded = library.encode([u[1:] if s else "\n" + u for u, s in zip(units, spaced)], num_threads=1)
    return [e if s else e[2:] for e, s in zip(encoded, spaced)]


@cache
def units_of(model: bytes) -> tuple[Vocabulary, Units]:
    """A model and its latest units, kept by each Python worker."""
    vocabulary = Vocabulary(model)
    return vocabulary, Units(vocabulary.encode)


def encoder(model: bytes, units_kept: int = UNITS_KEPT):
    """A function from a text column to its piece ids, without begin or end ids. NULL and empty texts have none.

    Each Python worker keeps about ``units_kept`` units for the texts to come; fewer take less memory and more time.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        _, units = units_of(model)
        sizes, numbers = units.of(pc.replace_substring(texts, SPACE, " "), units_kept)
        ends = np.cumsum(sizes)
        ids = [units.ids_of(numbers[i:j])[0] for i, j in zip(ends - sizes, ends)]
        offsets = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return encode


def decoder(model: bytes):
    """A function from a column of piece ids to the text they spell; NULL counts as no ids."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        spelled = pa.array(units_of(model)[0].spelled, pa.binary())
        ids = pc.fill_null(ids, pa.scalar([], ids.type))
        pieces = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), spelled.take(ids.flatten()))
        texts = zip(pc.binary_join(pieces, b"").to_pylist(), pc.list_slice(ids, 0, 1).to_pylist())
        # The space that encoding put before the text goes; an unknown piece brings one of its own.
        return pa.array([readable(t[1:] if t[:1] == b" " and first != [0] else t) for t, first in texts], pa.string())

    return decode


def readable(data: bytes) -> str:
    """UTF-8 text with one replacement character for every byte that is not part of a character."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        marked = data.decode(errors="surrogateescape")
        return re.sub("[\udc80-\udcff]", "�", marked)


def encode_and_decode(df, model: bytes, text: str = "text"):
    """Add ``ids``, the piece ids of every text, and ``decoded``, the text they stand for.

    Columns of these names are replaced. Repeated rows get equal results.
    """
    with_ids = df.withColumn("ids", encoder(model)(F.col(text)))
    return with_ids.withColumn("decoded", decoder(model)(F.col("ids")))


def ids_text(ids: Column) -> Column:
    """Decimal ids joined by commas."""
    return F.array_join(ids.cast("array<string>"), ",")
