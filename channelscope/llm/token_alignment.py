"""Which tokens of two tokenizers stand for the same text, and how often they meet in a corpus.

Both tokenizers cut a text into tokens. Where tokens of both end at the same byte, the text is
cut into groups, and all tokens of a group are linked across the two sides. How many documents hold
a link tells the usual counterpart of a token from chance meetings.

A corpus holds more links than fit in memory, so they are counted in sorted runs:

1. each task writes the links of a few megabytes of text as compressed runs, one for each
   part of the first side's ids, sorted by link and then by document;
2. the runs of a part are merged by a heap, a bounded number at a time, until one list
   of counts is left for each part. It is ordered by the first side's ids, so the highest count
   of an id is found in passing;
3. the runs stream past the counts of their part once more, and each returns what its
   documents gain. Counts are laid out again for every few hundred runs, so that no part,
   however common its ids, waits for one task.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from functools import cache
from heapq import merge as heap_merge
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelscope.llm.common import ready_for_python
from channelscope.llm.pieces import encode_units, within_words
from channelscope.llm.units import Units
from channelscope.session import stage

#: Parts of the first side's ids, text in one set of runs, runs merged at a time, and runs that pass one copy of the counts.
PARTS, RUN_BYTES, FAN_IN, RUNS_PER_COPY = 16, 2 << 20, 64, 512
#: Groups with more links than this are counted by distinct ids instead of link by link.
LARGE_GROUP = 4096
DOCUMENTS = -1
#: Stands for a unit of text whose tokens do not spell it.
MISSPELT = -1

COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
RUNS = "run string, part int, n_documents int, links binary, holders binary"


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length, compressed; the first, which ascends, as differences."""
    table = np.stack([np.asarray(c, np.int64) for c in columns])
    table[0, 1:] -= table[0, :-1].copy()
    return zstandard.ZstdCompressor(1).compress(table.astype("<i8").tobytes())


def unpack(data: bytes, columns: int = 2) -> np.ndarray:
    table = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<i8").reshape(columns, -1).copy()
    np.cumsum(table[0], out=table[0])
    return table


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: printable ones stand for themselves, others follow from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def splits_words(a: str) -> bool:
    """Whether a byte-level tokenizer, given as JSON, cuts every text at the spaces before words and leaves it as it is."""
    spec = json.loads(a)
    before = spec.get("pre_tokenizer") or {}
    return (
        before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space", True)
        and not any(spec.get(k) for k in ("normalizer", "truncation", "padding")) and all(t["special"] for t in spec["added_tokens"])
    )


class Tokenizers:
    """A byte-level tokenizer (a) and a merge-type SentencePiece model (b), with the bytes of their tokens."""

    def __init__(self, a: str, b: bytes) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tokenizers

        self.a, self.b = tokenizers.Tokenizer.from_str(a), sentencepiece.SentencePieceProcessor(model_proto=b)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        letters, special = byte_letters(), self.a.get_added_tokens_decoder()
        size = self.a.get_vocab_size()
        entries = [self.a.id_to_token(i) or "" for i in range(size)]
        self.bytes_a = [e.encode() if i in special else bytes(map(letters.__getitem__, e)) for i, e in enumerate(entries)]
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]
        self.lengths = [np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b)]
        #: Ids as text with what follows them: a comma within a side, a bar between the sides, a semicolon between groups.
        self.written = [f"{i}{s}" for n in (size, len(pieces)) for i in range(n) for s in ",|;"]

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(b)
        #: Texts are encoded word by word, or whole if a token may go on after a word.
        self.units = Units(self.encode, whole=not (splits_words(a) and within_words(spec)))

    def encode(self, units: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of units on both sides, one after the other, and how many each has; a lone -1 where a side does not spell the unit."""
        found = [e.ids for e in self.a.encode_batch_fast(units, add_special_tokens=False)], encode_units(self.b, units)
        data = pa.array([unit.encode() for unit in units], pa.binary())
        for table, side in zip((self.bytes_a, self.bytes_b), found):
            ids, sizes = flat(side)
            ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            tokens = pa.ListArray.from_arrays(ends, pa.array(table, pa.binary()).take(pa.array(ids)))
            for i in np.flatnonzero(pc.not_equal(pc.binary_join(tokens, b""), data)):
                side[i] = [MISSPELT]
        return [flat(side) for side in found]

    def encode_texts(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both sides all ids in a row, and the number of each one's text; none for texts that a side does not spell."""
        sizes, numbers = self.units.of(texts)
        text_of = np.repeat(np.arange(len(texts)), sizes)
        sides = []
        for side in range(2):
            ids, n = self.units.ids_of(numbers, side)
            sides.append((ids, np.repeat(text_of, n)))
        spelt = np.ones(len(texts), bool)
        for ids, text in sides:
            spelt[text[ids == MISSPELT]] = False
        return [(ids[spelt[text]], text[spelt[text]]) for ids, text in sides]


@cache
def tokenizers_of(a: str, b: bytes) -> Tokenizers:
    """Kept by each Python worker."""
    return Tokenizers(a, b)


def flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each unit has."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum()), sizes


class Alignment:
    """Groups of a few documents: ids, documents and groups of the tokens of both sides."""

    def __init__(self, coders: Tokenizers, texts: pa.Array, large_group: int = LARGE_GROUP) -> None:
        self.coders, self.n, self.large_group = coders, len(texts), large_group
        (self.a, self.doc_a), (self.b, self.doc_b) = coders.encode_texts(texts)
        # Both sides spell all texts in full, so their byte offsets may run on over the documents.
        ends_a, ends_b = (np.cumsum(length[ids]) for length, ids in zip(coders.lengths, (self.a, self.b)))
        shared = np.zeros(len(ends_b) + 1, np.int64)
        at = np.searchsorted(ends_b, ends_a)
        ends_both = ends_b[np.minimum(at, max(len(ends_b) - 1, 0))] == ends_a if len(ends_a) else np.zeros(0, bool)
        shared[at[ends_both] + 1] = 1
        self.group_a = np.cumsum(ends_both) - ends_both
        self.group_b = np.cumsum(shared)[:-1]
        groups = int(ends_both.sum())
        self.size_a, self.size_b = np.bincount(self.group_a, minlength=groups), np.bincount(self.group_b, minlength=groups)
        self.doc = self.doc_a[np.flatnonzero(ends_both)]

    def counts(self) -> list[np.ndarray]:
        """Per document: tokens of both sides, groups and links."""
        links = np.zeros(self.n, np.int64)
        np.add.at(links, self.doc, self.size_a * self.size_b)
        return [*(np.bincount(d, minlength=self.n) for d in (self.doc_a, self.doc_b, self.doc)), links]

    def groups(self) -> list[str]:
        """Per document, its groups as ``a1,a2|b1;a3|b2,b3``."""
        before_a, before_b = np.cumsum(self.size_a), np.cumsum(self.size_b) - self.size_b
        code = np.empty(len(self.a) + len(self.b), np.int64)
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (self.group_a, self.group_b))
        code[np.arange(len(self.a)) + before_b[self.group_a]] = 3 * self.a + last_a
        code[np.arange(len(self.b)) + before_a[self.group_b]] = 3 * (self.b + len(self.coders.bytes_a)) + 2 * last_b
        ends = np.cumsum(np.bincount(self.doc_a, minlength=self.n) + np.bincount(self.doc_b, minlength=self.n)).tolist()
        code, written = code.tolist(), self.coders.written
        return ["".join(map(written.__getitem__, code[i:j]))[:-1] for i, j in zip([0, *ends], ends)]

    def holders(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct links with the documents that hold them, by link and document, and how often each does."""
        wide, n = len(self.coders.bytes_b), max(self.n, 1)
        keys = lambda a, b, doc: (a * wide + b) * n + doc
        start_b = np.cumsum(self.size_b) - self.size_b
        times = np.where(self.size_a * self.size_b > self.large_group, 0, self.size_b)[self.group_a]
        which = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(start_b[self.group_a], times)
        found, held = np.unique(keys(np.repeat(self.a, times), self.b[which], np.repeat(self.doc_a, times)), return_counts=True)
        start_a, found, held = np.cumsum(self.size_a) - self.size_a, [found], [held]
        for g in np.flatnonzero(self.size_a * self.size_b > self.large_group):
            (a, of_a), (b, of_b) = (
                np.unique(ids[start[g] : start[g] + size[g]], return_counts=True)
                for ids, start, size in ((self.a, start_a, self.size_a), (self.b, start_b, self.size_b))
            )
            found.append(keys(np.repeat(a, len(b)), np.tile(b, len(a)), self.doc[g]))
            held.append(np.outer(of_a, of_b).ravel())
        if len(found) > 1:
            distinct, back = np.unique(np.concatenate(found), return_inverse=True)
            total = np.zeros(len(distinct), np.int64)
            np.add.at(total, back, np.concatenate(held))
            found, held = [distinct], [total]
        return found[0] // n, found[0] % n, held[0]

    def runs(self) -> Iterator[tuple[int, bytes, bytes]]:
        """For each part of the first side's ids: its links with their number of documents, and these documents."""
        link, doc, held = self.holders()
        part = link // len(self.coders.bytes_b) % PARTS
        for p in range(PARTS):
            here = np.flatnonzero(part == p)
            if len(here):
                distinct, documents = np.unique(link[here], return_counts=True)
                yield p, pack(distinct, documents), pack(np.arange(len(here)), doc[here], held[here])


def slices(texts: pa.Array, run_bytes: int) -> Iterator[slice]:
    """Rows of a batch in a row, with a few megabytes of text at most unless one text is longer."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text.as_py() or "")
        if size and size + length > run_bytes:
            yield slice(start, i)
            start, size = i, 0
        size += length
    if start < len(texts):
        yield slice(start, len(texts))


def merge_counts(key: tuple, runs: pa.Table) -> pa.Table:
    """The sorted runs of a group as one, with the sum of each link's documents."""
    opened = [zip(*(c.tolist() for c in unpack(data.as_py()))) for data in runs["links"]]
    summed = [(link, sum(map(itemgetter(1), same))) for link, same in groupby(heap_merge(*opened), itemgetter(0))]
    part, lot = (k.as_py() for k in key)
    return pa.table({"part": pa.array([part], pa.int32()), "lot": pa.array([lot], pa.int64()), "links": [pack(*zip(*summed))]})


def align(df: DataFrame, a: str, b: bytes, key: str = "doc_id", text: str = "text", *, digest: bool = False) -> DataFrame:
    """One row per row of ``df``: its key, ``groups``, and counts of tokens, groups and links.

    ``a`` is the JSON of a byte-level tokenizer and ``b`` a SentencePiece model that puts a space before
    a text; ``a`` gets it too. ``groups`` lists the ids of both sides by group, ``a1,a2|b1;a3|b2,b3``; with
    ``digest`` its SHA-256 takes its place. A link is any pair of tokens in one group and counts as many
    documents as hold it. ``n_best`` is the number of links whose count is the highest of their first id in the
    corpus, ties included, and ``count_sum`` the sum of all links' counts.

    Texts that are NULL or empty, or that the tokens of a side do not spell, have no tokens: zeros and
    an empty text. Repeated rows and keys count as documents of their own.
    """
    spark = df.sparkSession
    ready_for_python(spark, megabytes=4)
    run_bytes, large_group = RUN_BYTES, LARGE_GROUP
    described = T.ArrayType(T.StructType([T.StructField("key", df.schema[key].dataType), *T.StructType.fromDDL(f"groups string, {COUNTS}").fields]))
    schema = T.StructType([*T.StructType.fromDDL(RUNS).fields, T.StructField("documents", described)])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = tokenizers_of(a, b)
        for batch in batches:
            for rows in slices(batch["text"], run_bytes):
                part = batch.slice(rows.start, rows.stop - rows.start)
                found, run = Alignment(coders, part["text"], large_group), str(uuid.uuid4())
                groups = found.groups()
                if digest:
                    groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
                columns = [part["key"], pa.array(groups, pa.string()), *map(pa.array, found.counts())]
                documents = pa.StructArray.from_arrays(columns, ["key", "groups", "n_a", "n_b", "n_groups", "n_links"])
                yield rows_of([(run, DOCUMENTS, found.n, None, None)], pa.ListArray.from_arrays([0, found.n], documents))
                for p, links, holders in found.runs():
                    yield rows_of([(run, p, found.n, links, holders)], pa.nulls(1, pa.list_(documents.type)))

    def rows_of(rows: list[tuple], documents: pa.Array) -> pa.RecordBatch:
        types = [pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        names = ["run", "part", "n_documents", "links", "holders", "documents"]
        return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*rows), types)), documents], names)

    written = stage(df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(write, schema), "alignment_runs")
    runs = written.where(F.col("part") != DOCUMENTS).drop("documents")
    n_runs = written.where(F.col("part") == DOCUMENTS).count()

    counts, lots = runs.select("part", F.xxhash64("run").alias("lot"), "links"), n_runs
    while lots > 0:
        lots = ceil(lots / FAN_IN)
        counts = counts.withColumn("lot", F.pmod("lot", F.lit(lots)))
        counts = counts.groupBy("part", "lot").applyInArrow(merge_counts, "part int, lot bigint, links binary")
        if lots == 1:
            break
    counts = stage(counts.select("part", "links"), "alignment_counts")

    gains = gains_of(counts, runs, ceil(n_runs / RUNS_PER_COPY) or 1, len(tokenizers_of(a, b).bytes_b))
    none = F.transform("documents", lambda d: F.lit(0).cast("bigint"))
    summed = lambda name: F.aggregate(
        F.coalesce(F.col("gains"), F.array()), none, lambda total, gain: F.zip_with(total, gain[name], lambda x, y: x + y)
    ).alias(name)
    by_run = gains.groupBy("run").agg(F.collect_list(F.struct("n_best", "count_sum")).alias("gains"))
    whole = written.where(F.col("part") == DOCUMENTS).select("run", "documents").join(by_run, "run", "left")
    return whole.select(F.explode(F.arrays_zip("documents", summed("n_best"), summed("count_sum"))).alias("d")).select(
        F.col("d.documents.key").alias(key), *[F.col(f"d.documents.{c}") for c in ("n_a", "n_b", "n_groups", "n_links")],
        "d.n_best", "d.count_sum", "d.documents.groups",
    )


def gains_of(counts: DataFrame, runs: DataFrame, copies: int, wide: int) -> DataFrame:
    """What the documents of every run gain in every part: ``run`` and the arrays ``n_best`` and ``count_sum``.

    The counts of a part come first in each of its ``copies`` lots, and its runs stream past them.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = documents = highest = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["run"] is None:
                    links, documents = unpack(row["links"])
                    first = links // wide
                    starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
                    sizes = np.diff(np.append(starts, len(first)))
                    highest = np.repeat(np.maximum.reduceat(documents, starts), sizes) == documents
                    continue
                link, times = unpack(row["links"])
                _, holder, held = unpack(row["holders"], 3)
                at = np.repeat(np.searchsorted(links, link), times)
                best, total = np.zeros((2, row["n_documents"]), np.int64)
                np.add.at(best, holder, held * highest[at])
                np.add.at(total, holder, held * documents[at])
                yield pa.RecordBatch.from_pylist([{"run": row["run"], "n_best": best.tolist(), "count_sum": total.tolist()}], GAINS)

    columns = ["part", "copy", "run", "n_documents", "links", "holders"]
    first = counts.select(
        "part", F.explode(F.expr(f"sequence(0L, {copies - 1}L)")).alias("copy"), F.lit(None).cast("string").alias("run"),
        F.lit(0).alias("n_documents"), "links", F.lit(None).cast("binary").alias("holders"),
    )
    lots = first.union(runs.withColumn("copy", F.pmod(F.xxhash64("run"), F.lit(copies))).select(columns)).repartition("part", "copy")
    in_order = lots.sortWithinPartitions("part", "copy", F.col("run").asc_nulls_first())
    return in_order.mapInArrow(stream, "run string, n_best array<bigint>, count_sum array<bigint>")


GAINS = pa.schema([("run", pa.string()), ("n_best", pa.list_(pa.int64())), ("count_sum", pa.list_(pa.int64()))])
