"""Language identification with one filter for all languages.

The filter is a Bloom filter whose slots hold a bit for every language, so one look
at the slots of an n-gram returns all languages that contain it. A text is judged by
how many of its n-grams each language has, corrected for what the filter returns by
chance: a language that fills more slots is found more often in any text. Shorter
n-grams decide on texts whose longest ones say nothing, down to single letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import ready_for_python

UNKNOWN = "und"
GRAM = 4
WORD = 64
# Texts whose n-grams a worker holds at a time while it learns.
TEXTS_AT_ONCE = 256


@cache
def letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for c in map(chr, range(0x110000)):
        if c.isalpha() or category(c)[0] == "M":  # vowel signs and accents are part of their word
            table[ord(c)] = ord(c.lower()[0])
    return table


def spelled(text: str | None) -> np.ndarray:
    """The letters of a text, with one space before, between and after its words; nothing without letters."""
    codes = letters()[np.frombuffer(f" {text or ''} ".encode("utf-32-le", "replace"), np.uint32)]
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))].astype(np.uint64)
    return codes if len(codes) > 1 else codes[:0]


def grams(codes: np.ndarray, size: int = GRAM) -> np.ndarray:
    """Hashes of the n-grams of ``size`` letters and spaces."""
    n = max(0, len(codes) - size + 1)
    h = np.full(n, GRAM - size, np.uint64)
    for k in range(size if n else 0):
        h = (h + codes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def all_grams(text: str | None) -> np.ndarray:
    """Hashes of the distinct n-grams of a text, of every size."""
    codes = spelled(text)
    return np.unique(np.concatenate([grams(codes, size) for size in range(1, GRAM + 1)]))


def slots(hashes: np.ndarray, bits: int, looks: int) -> list[np.ndarray]:
    """The slots of each n-gram, one array for each look, in a filter of 2^bits slots."""
    low = (1 << bits) - 1
    return [((hashes >> np.uint64(k * (64 - bits) // max(1, looks - 1))) & np.uint64(low)).astype(np.int64) for k in range(looks)]


@dataclass
class LanguageFilter:
    """Languages in the order of their bits, the slots with a word for every 64 languages, and how many looks an n-gram takes.

    The language with most texts comes first and wins ties.
    """

    languages: list[str]
    masks: np.ndarray
    looks: int

    def __post_init__(self) -> None:
        filled = np.array([np.mean(self.holding(self.masks, i)) for i in range(len(self.languages))])
        self.by_chance = filled**self.looks

    @staticmethod
    def holding(masks: np.ndarray, i: int) -> np.ndarray:
        """Which of the masks have the bit of language ``i``."""
        return masks[:, i // WORD] & np.uint64(1 << i % WORD) != 0

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language with most n-grams beyond chance, and its share among all languages.

        A text in letters that no language has gets the language with most texts, with share 0.
        """
        codes = spelled(text)
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        for size in range(GRAM, 0, -1):
            true = self.beyond_chance(grams(codes if size > 1 else codes[codes != 32], size)).round(6)
            if true.any():
                best = int(np.argmax(true))
                return self.languages[best], float(true[best] / true.sum())
        return self.languages[0], 0.0

    def beyond_chance(self, hashes: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language has, less those found by chance."""
        masks = np.bitwise_and.reduce([self.masks[s] for s in slots(hashes, len(self.masks).bit_length() - 1, self.looks)])
        found = np.array([np.count_nonzero(self.holding(masks, i)) for i in range(len(self.languages))])
        return np.maximum(0, found - len(hashes) * self.by_chance) / np.maximum(1e-9, 1 - self.by_chance)


def learn(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    *,
    sample_per_language: int = 2000,
    min_share: float = 0.01,
    min_ratio: float = 0.25,
    bits: int = 20,
    looks: int = 2,
) -> LanguageFilter:
    """Fit a filter on labelled texts.

    Fits on a sample of about ``sample_per_language`` different texts of each language,
    chosen by a hash of the text; copies count once. An n-gram counts for a language if at least ``min_share``
    of its texts hold it, and at least ``min_ratio`` times the share of the language
    that uses it most; so passages in a foreign language do no harm. The driver
    receives at most 2^bits slots for every 64 languages, whatever the input. Texts or
    labels that are NULL are left out.
    """
    ready_for_python(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    different = rows.select("lang", F.xxhash64("text").alias("hash")).distinct()
    counts = different.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    languages = [r["lang"] for r in counts]
    if not languages:
        return LanguageFilter([], np.zeros((1 << bits, 1), np.uint64), looks)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], sample_per_language / r["count"])])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    index = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])
    sample = rows.where(draw < share[F.col("lang")]).distinct().select("text", index[F.col("lang")].alias("bit"))

    def distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch["bit"].to_numpy()
            for some in range(0, len(bit), TEXTS_AT_ONCE):
                for language in np.unique(bit[some : some + TEXTS_AT_ONCE]):
                    texts = batch["text"].slice(some, TEXTS_AT_ONCE).filter(pa.array(bit[some : some + TEXTS_AT_ONCE] == language))
                    found, n = np.unique(np.concatenate([all_grams(t.as_py()) for t in texts]).view(np.int64), return_counts=True)
                    bits = pa.array(np.full(len(found), language, np.int32))
                    yield pa.RecordBatch.from_arrays([pa.array(found), bits, pa.array(n)], ["gram", "bit", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(bit), pa.int64()), pa.array(bit, pa.int32()), pa.array(np.ones(len(bit), np.int64))],
                ["gram", "bit", "n"],
            )

    uses = sample.mapInArrow(distinct_grams, "gram long, bit int, n long").groupBy("gram", "bit").agg(F.sum("n").alias("n"))
    texts = {r["bit"]: r["n"] for r in uses.where("gram is null").collect()}
    total = F.create_map(*[F.lit(x) for i in range(len(languages)) for x in (i, float(texts.get(i, 1)))])
    shares = uses.where("gram is not null").withColumn("share", F.col("n") / total[F.col("bit")]).where(F.col("share") >= min_share)
    top = shares.groupBy("gram").agg(F.collect_list(F.struct("bit", "share")).alias("by"), F.max("share").alias("most"))
    used = top.select("gram", F.explode(F.filter("by", lambda x: x["share"] >= min_ratio * F.col("most"))["bit"]).alias("bit"))

    def to_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch["bit"].to_numpy()
            word, mask = pa.array(bit // WORD), pa.array((np.uint64(1) << (bit % WORD).astype(np.uint64)).view(np.int64))
            for slot in slots(batch["gram"].to_numpy().view(np.uint64), bits, looks):
                yield pa.RecordBatch.from_arrays([pa.array(slot), word, mask], ["slot", "word", "mask"])

    filled = used.mapInArrow(to_slots, "slot long, word int, mask long")
    table = filled.groupBy("slot", "word").agg(F.bit_or("mask").alias("mask")).toPandas()
    masks = np.zeros((1 << bits, -(-len(languages) // WORD)), np.uint64)
    masks[table["slot"].to_numpy(np.int64), table["word"].to_numpy(np.int64)] = table["mask"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilter(languages, masks, looks)


def identify(df: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Add ``language``, a struct of ``lang_pred`` and ``score`` (0 to 1).

    Texts that are NULL or hold no letter are ``und`` with score 0; so are all texts
    if ``model`` has no languages. Only the text is looked at, and all of it. A column
    named ``language`` is replaced.
    """
    ready_for_python(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def of(texts: pa.Array) -> pa.Array:
        found = [shared.value.classify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang_pred", "score"],
        )

    # Otherwise a filter on the result would judge every text a second time, in a worker of its own.
    return df.withColumn("language", of.asNondeterministic()(F.col(text)))
