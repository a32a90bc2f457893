"""Removing passages that repeat across documents, by seed and extend.

Seeds: each window of ``length`` words chooses the k-word gram with the smallest
hash as its anchor (winnowing). Equal windows choose equal anchors, so every
repeat over the threshold shares one. An anchor is stored once with its context,
the stretch of all windows that chose it, which is about one row per seven words.

Extend: occurrences of an anchor meet in one shuffle. Where the whole context
occurred earlier, the match reaches at least to both ends of it. Where documents
agree on only part of the context, the match ends inside; those few contexts are
compared window by window in a second, small shuffle. Overlapping matches are then
joined into maximal repeats.

Nothing is ever paired with all its copies. Occurrences are only ranked, and each
batch sends no context twice, so a passage found in every document stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.llm.common import ready_for_python, words_of

GRAM = 8
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

MATCH = "anchor long, context long, doc long, version int, start int, end int, known boolean"


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Stretches:
    """Hashes of any stretch of a sequence of word hashes, from running sums."""

    def __init__(self, words: np.ndarray) -> None:
        powers = np.full(len(words) + 1, BASE)
        powers[0] = 1
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(words * np.cumprod(powers)[:-1])))
        powers[1:] = INVERSE
        self.back = np.cumprod(powers)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For each position, where the first smallest of the ``width`` grams from there on is."""
    n = len(grams)
    best, reach = np.arange(n), 1
    while reach < width:
        step = min(reach, width - reach)
        ahead = best[np.minimum(np.arange(n) + step, n - 1)]
        best = np.where(grams[ahead] < grams[best], ahead, best)
        reach += step
    return best


class Batch:
    """Word hashes of a batch of documents, laid end to end in the order of documents."""

    def __init__(self, frame: pa.Table) -> None:
        frame = frame.sort_by([("doc", "ascending"), ("version", "ascending")]).combine_chunks()
        words = frame["words"].combine_chunks()
        offsets = words.offsets.to_numpy().astype(np.int64)
        self.table, self.first = frame, offsets[:-1] - offsets[0]
        self.n_words = np.diff(offsets)
        self.words = words.flatten().to_numpy().view(np.uint64)
        self.doc = np.repeat(np.arange(len(self.n_words)), self.n_words)
        self.ids = frame["doc"].to_numpy()
        self.versions = frame["version"].to_numpy()

    def matches(self, anchor: np.ndarray, context: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
        """Rows to compare across documents; what this batch itself holds earlier is settled here.

        ``start`` and ``end`` are places in the batch, in ascending order.
        """
        doc = self.doc[start]
        rows = pd.DataFrame(
            {
                "anchor": anchor.view(np.int64), "context": context.view(np.int64),
                "doc": self.ids[doc], "version": self.versions[doc],
                "start": start - self.first[doc], "end": end - self.first[doc],
            }
        )
        _, earliest, of = np.unique(mixed(anchor) + context, return_index=True, return_inverse=True)
        first = rows.iloc[earliest[of]]
        same = [first[c].to_numpy() == rows[c].to_numpy() for c in ("doc", "version", "start")]
        known = ~np.logical_and.reduce(same)
        return pd.concat([rows[~known].assign(known=False), covers(rows[known])])


def covers(found: pd.DataFrame) -> pd.DataFrame:
    """Join overlapping stretches of each document; rows come in order of document and start."""
    if not len(found):
        return found.assign(known=True)
    new = (
        (found["doc"] != found["doc"].shift()) | (found["version"] != found["version"].shift())
        | (found["start"] > found["end"].shift())
    ).cumsum()
    joined = found.groupby(new.to_numpy(), sort=False).agg(
        {"anchor": "first", "context": "first", "doc": "first", "version": "first", "start": "first", "end": "max"}
    )
    key = mixed(joined["doc"].to_numpy().view(np.uint64) + joined["start"].to_numpy().astype(np.uint64))
    return joined.assign(anchor=key.view(np.int64), context=0, known=True)


def seeds(length: int):
    """Anchors with their contexts, for batches of (doc, version, words)."""
    width = length - GRAM + 1

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = Batch(pa.Table.from_batches([batch]))
            last = (b.first + b.n_words - length)[b.doc]
            places = np.flatnonzero(np.arange(len(b.words)) <= last)
            if not len(places):
                continue
            hashes = Stretches(b.words)
            at = np.arange(len(b.words) - GRAM + 1)
            grams = hashes(at, at + GRAM)
            chosen = anchors(grams, width)[places]
            new = np.flatnonzero(np.diff(chosen, prepend=-1) | (np.diff(places, prepend=-2) != 1))
            start, end = places[new], places[np.append(new[1:], len(places)) - 1] + length
            yield from arrow(b.matches(grams[chosen[new]], hashes(start, end), start, end))

    return of


def windows(length: int):
    """Every window of the contexts to compare closely, for batches of (doc, version, words, found)."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = Batch(pa.Table.from_batches([batch]))
            found = b.table["found"].combine_chunks()
            of_doc = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
            start, end, known = (x.to_numpy(zero_copy_only=False) for x in found.flatten().flatten())
            rows = pd.DataFrame({"i": of_doc, "start": start, "end": end, "known": known}).sort_values(["i", "start"])
            done, rest = rows[rows["known"]], rows[~rows["known"]]
            i = done["i"].to_numpy()
            yield from arrow(
                covers(done.assign(anchor=0, context=0, doc=b.ids[i], version=b.versions[i]).drop(columns=["i", "known"]))
            )
            first, count = rest["start"].to_numpy() + b.first[rest["i"]], (rest["end"] - rest["start"]).to_numpy() - length + 1
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            if len(at):
                found_hashes = Stretches(b.words)(at, at + length)
                yield from arrow(b.matches(found_hashes, np.zeros_like(found_hashes), at, at + length))

    return of


def arrow(rows: pd.DataFrame) -> Iterator[pa.RecordBatch]:
    """Record batches of match rows."""
    types = {"anchor": "int64", "context": "int64", "doc": "int64", "version": "int32", "start": "int32", "end": "int32", "known": "bool"}
    schema = pa.schema([(k, pa.type_for_alias(v)) for k, v in types.items()])
    yield from pa.Table.from_pandas(rows[list(types)].astype(types), schema, preserve_index=False).to_batches()


def later(matches: DataFrame) -> Column:
    """True where the same context starts earlier: in a smaller document, or before in the same one."""
    order = Window.partitionBy("anchor", "context").orderBy("doc", "version", "start")
    return F.rank().over(order) > 1


def repeated_spans(texts: DataFrame, *, length: int = 20) -> DataFrame:
    """(doc, version, spans): the stretches of words that windows starting earlier elsewhere cover.

    ``texts`` has ``doc``, ``version`` and ``text`` as ``keyed_texts`` makes them.
    Documents without repeats have no row.
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM} words")
    ready_for_python(texts.sparkSession)
    hashed = F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words")

    matches = texts.select("doc", "version", hashed).mapInArrow(seeds(length), MATCH)
    whole = Window.partitionBy("anchor").orderBy("context", "doc", "version", "start").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches = matches.withColumn("partly", F.min("context").over(whole) != F.max("context").over(whole))
    matches = matches.withColumn("known", F.col("known") | later(matches)).where("known or partly")

    found = matches.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end", "known")).alias("found"))
    with_found = texts.join(found.hint("shuffle_merge"), ["doc", "version"])
    closely = with_found.select("doc", "version", hashed, "found").mapInArrow(windows(length), MATCH)
    closely = closely.withColumn("known", F.col("known") | later(closely)).where("known")
    return closely.groupBy("doc", "version").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


NO_KEY = -(1 << 63)


def keyed_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """(doc, version, text): ``version`` tells texts apart that share a key; a NULL key counts as the smallest."""
    return df.select(
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc"),
        F.hash(F.coalesce(F.col(text), F.lit(""))).alias("version"),
        F.col(text).alias("text"),
    )


def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """A text without the words in ``spans``, joined by single spaces, and how many words it had and lost."""
    n_words, n_removed, left = [], [], []
    for text, found in zip(texts, spans):
        words = (text.as_py() or "").encode().split()
        kept, at = [], 0
        for span in found.as_py() or ():
            kept += words[at : span["start"]]
            at = max(at, span["end"])
        kept += words[at:]
        n_words.append(len(words))
        n_removed.append(len(words) - len(kept))
        left.append(b" ".join(kept).decode())
    columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(left, pa.string())]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept"])


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", *, length: int = 20) -> DataFrame:
    """(key, n_words, n_removed, kept): every document without the words that repeat earlier ones.

    A word goes if a window of ``length`` words around it also starts earlier: in a
    document with a smaller key, or before in the same document. Windows are judged
    on the input. A NULL text counts as empty. Rows that repeat a document are the
    same document and lose nothing to each other.
    """
    texts = keyed_texts(df, key, text)
    spans = repeated_spans(texts, length=length)
    cut = F.arrow_udf(without, "n_words long, n_removed long, kept string")
    # Both joins deal out the same texts by the same columns, so Spark shuffles them once.
    joined = texts.join(spans.hint("shuffle_merge"), ["doc", "version"], "left")
    return joined.select(F.nullif("doc", F.lit(NO_KEY)).alias(key), cut("text", "spans").alias("result")).select(key, "result.*")
