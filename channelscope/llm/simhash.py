"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint is met in the middle: it emits every variant of itself within half
the allowed distance. Two fingerprints within the distance then share a variant,
and all that share one are linked, by the triangle inequality. So each variant
links its fingerprints to their smallest one, never all pairs, and a variant has
as many fingerprints as the ball has points, however many documents are copies.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.llm.common import ready_for_python
from channelscope.llm.components import connected
from channelscope.session import stage

SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    spans = map(slice, starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED))
    n = len(words) - size + 1
    octets = np.fromiter(hashes, np.uint64, n).astype("<u8").view(np.uint8).reshape(n, 8)
    set_bits = np.stack([np.bincount(octets[:, k], minlength=256) @ BITS for k in range(8)])
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


#: The eight bits of every byte value, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of a text: ASCII letters in lower case, words split at ASCII white space."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return of(text)


def ball(radius: int) -> list[int]:
    """Masks of at most ``radius`` of 64 bits, as signed integers, fewest bits first."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of fingerprints that connect all within ``max_distance`` bits of each other.

    ``fingerprints`` has one column ``fp`` of distinct values. For an odd distance
    the variants within the larger half meet those within the smaller half.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    inner = len(ball(near))
    variants = fingerprints.select(
        "fp", F.posexplode(F.array(*[F.lit(m).cast("long") for m in ball(far)])).alias("i", "mask")
    ).select("fp", (F.col("i") < inner).alias("inner"), F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"))
    center = F.min(F.when(F.col("inner"), F.col("fp"))).over(Window.partitionBy("variant"))
    return (
        variants.select("fp", center.alias("center"))
        .where("fp <> center")
        .select(F.greatest("fp", "center").alias("a"), F.least("fp", "center").alias("b"))
        .distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def components(prints: DataFrame, max_distance: int) -> DataFrame:
    """For every fingerprint of ``prints`` (id, fp): ``component_id`` and ``leader``, the fingerprint of that document."""
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "fp")
    smallest = prints.groupBy("fp").agg(F.min(first).alias("first"))
    roots = connected(links(smallest.select("fp"), max_distance))
    linked = smallest.join(roots, smallest.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    leaders = linked.groupBy("root").agg(F.min("first").alias("first"))
    return linked.drop("first").join(leaders, "root").select(
        "fp", F.col("first.id").alias("component_id"), F.col("first.fp").alias("leader")
    )


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", *, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row per document: its key, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest key that links lead to, the own key included.
    Texts without words have fingerprint 0 and are linked like others. Repeated
    rows come out as often as they went in; a NULL key counts as the largest.
    """
    ready_for_python(df.sparkSession)
    prints = stage(df.select(F.col(key).alias("id"), simhash(F.col(text), shingle).alias("fp")), "fingerprints")
    groups = components(prints, max_distance).select("fp", "component_id")
    return prints.join(groups, "fp").select(
        F.col("id").alias(key), F.col("fp").alias("fingerprint"), "component_id"
    )


def one_of_each(
    df: DataFrame, key: str = "doc_id", text: str = "text", *, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """The rows of ``df`` without near-duplicates: of each group, the document with the smallest key stays.

    If several linked rows share that key and fingerprint, one of them stays.
    """
    # Whole rows are written while the workers run, so these get small batches.
    ready_for_python(df.sparkSession, megabytes=2)
    numbered = df.select(
        F.struct("*").alias("row"), F.col(key).alias("id"), simhash(F.col(text), shingle).alias("fp"), F.monotonically_increasing_id().alias("number")
    )
    rows = stage(numbered, "fingerprinted")  # once, so that the numbers stay
    prints = rows.select("id", "fp", "number")
    leaders = components(prints.select("id", "fp"), max_distance).where("fp = leader").select(F.col("fp").alias("leader"), "component_id")
    same = (prints.fp == leaders.leader) & prints.id.eqNullSafe(leaders.component_id)
    kept = prints.join(leaders, same, "left_semi").groupBy("id", "fp").agg(F.min("number").alias("number"))
    return rows.join(kept.select("number"), "number", "left_semi").select("row.*")
