"""Exact top-k inner products with a bit-sliced index.

Vectors are quantised to integers and stored as slices: one bitmap over the rows of
a block for every bit of every component. A query adds the slices that its own bits
call for, in carry-save fashion, and gets the score of all rows as slices again. The
best rows are then read from the most significant slice downward: a slice either
settles which rows are in, or narrows the rest. Rows that no slice can tell apart
have equal scores; there the smallest ids win.

All arithmetic is exact, so the result does not depend on the data's distribution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.llm.common import ready_for_python
from channelscope.session import stage

BLOCK_ROWS, BLOCK_QUERIES = 32_768, 64
LIMIT = 1 << 62


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; NULL for vectors that take no part. A value of 2^62 or more stops the job."""

    def value(x: Column) -> Column:
        scaled = scale * x.cast("double")
        too_large = F.raise_error(F.concat(F.lit("vector component too large for whole numbers: "), x.cast("string"))).cast("long")
        return F.when(F.abs(scaled) < float(LIMIT), F.floor(scaled)).otherwise(too_large)

    unfit = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    return F.when(~F.exists(vector, unfit), F.transform(vector, value))


class Slices:
    """Bitmaps of one block: ``bits[d][j]`` has bit j of component d, less the component's minimum, for every row."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.low = [int(x) for x in vectors.min(axis=0)]
        above = (vectors - vectors.min(axis=0)).astype(np.uint64)
        self.bits = [
            [np.packbits((column >> np.uint64(j)) & np.uint64(1) != 0, bitorder="little").tobytes() for j in range(int(column.max()).bit_length())]
            for column in above.T
        ]


def add_slices(query: list[int], low: list[int], bits: list[list[int]], everyone: int) -> tuple[list[int], int]:
    """Scores of all rows as slices, lowest first, and a constant to add to each score."""
    columns: list[list[int]] = [[]]
    constant = 0
    for q, least, slices in zip(query, low, bits):
        constant += q * least
        if q < 0:  # count what is missing to the largest value instead
            constant += q * ((1 << len(slices)) - 1)
            slices, q = [everyone ^ s for s in slices], -q
        for shift in range(q.bit_length()):
            if q >> shift & 1:
                columns += [[] for _ in range(shift + len(slices) + 1 - len(columns))]
                for j, s in enumerate(slices):
                    columns[shift + j].append(s)
    place = 0
    while place < len(columns):
        column = columns[place]
        if len(column) > 1 and place + 1 == len(columns):
            columns.append([])
        while len(column) > 1:
            a, b, c = column.pop(), column.pop(), column.pop() if column else 0
            either = a ^ b
            column.insert(0, either ^ c) if column else column.append(either ^ c)
            columns[place + 1].append((a & b) | (either & c))
        place += 1
    return [c[0] if c else 0 for c in columns], constant


def best_rows(scores: list[int], rows: int, k: int) -> int:
    """The bitmap of the k rows of ``rows`` with the highest scores; ties go to the lowest rows."""
    sure, open_ = 0, rows
    for s in reversed(scores):
        high = open_ & s
        if (sure | high).bit_count() <= k:
            sure, open_ = sure | high, open_ ^ high
        else:
            open_ = high
    for _ in range(k - sure.bit_count()):
        lowest = open_ & -open_
        sure, open_ = sure | lowest, open_ ^ lowest
    return sure


def block_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of bitmaps from rows (id, vector)."""

    def blocks(ids: list[np.ndarray], vectors: list[np.ndarray]) -> pa.RecordBatch:
        width = max(v.shape[1] for v in vectors)
        every = np.concatenate(ids)
        order = np.argsort(every, kind="stable")
        index = Slices(np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in vectors])[order])
        return pa.RecordBatch.from_arrays(
            [pa.array([every[order].tolist()]), pa.array([index.low], pa.list_(pa.int64())), pa.array([index.bits], pa.list_(pa.list_(pa.binary())))],
            ["ids", "low", "bits"],
        )

    ids, vectors, n = [], [], 0
    for batch in batches:
        lists = batch["vector"]
        sizes = np.diff(lists.offsets.to_numpy())
        flat = lists.flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):  # vectors of one length at a time; missing components count as 0
            at = np.flatnonzero(sizes == size)
            for part in np.array_split(at, -(-len(at) // BLOCK_ROWS)):
                ids.append(batch["id"].to_numpy()[part])
                vectors.append(flat[starts[part][:, None] + np.arange(size)])
                n += len(part)
                if n >= BLOCK_ROWS:
                    yield blocks(ids, vectors)
                    ids, vectors, n = [], [], 0
    if n:
        yield blocks(ids, vectors)


def search_blocks(k: int):
    """The k best rows of a block for every query of a block of queries."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.array(row["ids"])
                bits = [[int.from_bytes(s, "little") for s in slices] for slices in row["bits"]]
                everyone = (1 << len(ids)) - 1
                found = []
                for query in row["queries"]:
                    own = np.searchsorted(ids, query["id"]), np.searchsorted(ids, query["id"], "right")
                    rows = everyone ^ ((1 << int(own[1])) - (1 << int(own[0])))
                    scores, constant = add_slices(query["vector"], row["low"], bits, everyone)
                    best = best_rows(scores, rows, k)
                    while best:
                        at = (best & -best).bit_length() - 1
                        best &= best - 1
                        score = constant + sum((s >> at & 1) << place for place, s in enumerate(scores))
                        if not -(1 << 63) <= score < 1 << 63:
                            raise OverflowError(f"the score of {query['id']} and {ids[at]} does not fit in 64 bits")
                        found.append((query["id"], int(ids[at]), score))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[c] for f in found], pa.int64()) for c in range(3)], ["query_id", "vec_id", "score"]
                )

    return of


def top_k(
    vectors: DataFrame, queries: DataFrame, *, key: str = "vec_id", vector: str = "embedding", k: int = 10, scale: int = 1024
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` rows with the highest integer inner product.

    Both inputs are quantised to floor(scale * x). A query's own row is no candidate;
    ties go to the smaller id. Rows whose key or vector is NULL, or whose vector holds
    a NULL or non-finite component, take no part. Missing components count as 0. Of
    rows that repeat a query's key, the smallest vector is the query. Repeated
    candidate rows each count. A score among the best that leaves 64 bits stops the job.
    """
    spark = vectors.sparkSession
    ready_for_python(spark, 64)
    prepare = lambda df: df.select(F.col(key).cast("long").alias("id"), quantised(F.col(vector), scale).alias("vector")).dropna()
    rows = prepare(vectors)
    blocks = -(-max(1, rows.count()) // BLOCK_ROWS)
    index = stage(
        rows.repartition(blocks).mapInArrow(block_index, "ids array<long>, low array<long>, bits array<array<binary>>"),
        "bit-slices",
    )
    asked = prepare(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    groups = -(-max(1, asked.count()) // BLOCK_QUERIES)
    asked = (
        asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
        .groupBy("group").agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .select("queries")
    )
    pairs = index.crossJoin(stage(asked, "queries").repartition(groups))  # of blocks, not of rows
    found = pairs.mapInArrow(search_blocks(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
