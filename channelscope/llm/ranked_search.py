"""The best documents for each of many queries, by word statistics, without scoring every document.

Documents are indexed in blocks. A block knows the highest impact of each query term in it. For pairs
of the most common terms it also keeps the highest joint impact over the documents that hold both. A
document that reaches the highest impact of one common term seldom does so for another, so the joint
bound is well below the sum of the two.

A query combines these bounds: terms are paired where that lowers the bound most. Terms that cannot
lift a document over the scores found so far, even together, are not looked up except for documents
that other terms have brought in. A block whose bounds stay below is skipped whole.

Scores are whole numbers, so ranks do not depend on how documents are dealt out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil, floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from channelscope.llm.common import ready_for_python
from channelscope.session import stage

#: Documents in a block, common terms whose pairs have joint bounds, and queries that share one pass over the documents.
BLOCK, COMMON, QUERIES_PER_PASS = 2048, 32, 5000
#: All bytes that are not ASCII letters, digits or part of other characters separate terms.
SEPARATED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case; NULL has none."""
    return (text or "").encode().lower().translate(SEPARATED).split()


class Query(NamedTuple):
    number: int
    terms: tuple[int, ...]


class Statistics(NamedTuple):
    documents: int
    terms: int
    weights: list[int]


class Block:
    """Impacts of the query terms in some documents, with the highest of each term and of common pairs."""

    def __init__(self, stats: Statistics, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, of: np.ndarray, common: Sequence[int]) -> None:
        length = 10 + 90 * sizes * stats.documents // max(stats.terms, 1)
        weights = np.array(stats.weights, np.int64)
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[of]))
        order = np.argsort(terms, kind="stable")
        self.n, self.of, self.impacts = len(sizes), of[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1)).tolist()
        highest = np.zeros(len(weights), np.int64)
        np.maximum.at(highest, terms, impacts)
        self.highest = highest.tolist()
        self.pairs = self.joint_bounds(common)

    def joint_bounds(self, common: Sequence[int]) -> list[tuple[int, int, int, int]]:
        """(saved, a, b, bound) of pairs of common terms, those first whose bound is most below the sum of both."""
        table = np.zeros((len(common), self.n), np.int64)
        for row, term in zip(table, common):
            docs, impacts = self.list_of(term)
            row[docs] = impacts
        found = []
        for i, a in enumerate(common[:-1]):
            others = table[i + 1 :]
            joint = np.where((others > 0) & (table[i] > 0), others + table[i], 0).max(axis=1).tolist()
            for b, both in zip(common[i + 1 :], joint):
                bound = max(both, self.highest[a], self.highest[b])
                found.append((self.highest[a] + self.highest[b] - bound, a, b, bound))
        return sorted((p for p in found if p[0] > 0), reverse=True)

    def list_of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold a term, in order, and its impacts."""
        here = slice(self.starts[term], self.starts[term + 1])
        return self.of[here], self.impacts[here]

    def units(self, terms: Sequence[int]) -> list[tuple[int, tuple[int, ...]]]:
        """(bound, terms): the terms of a query alone or in pairs, lowest bound first."""
        left, units = {t for t in terms if self.highest[t]}, []
        for _, a, b, bound in self.pairs:
            if a in left and b in left:
                units.append((bound, (a, b)))
                left -= {a, b}
        return sorted(units + [(self.highest[t], (t,)) for t in left])

    def search(self, terms: Sequence[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a score above 0 and at least ``least``, and these scores."""
        units = self.units(terms)
        below, reach = 0, 0
        while below < len(units) and reach + units[below][0] < least:
            reach += units[below][0]
            below += 1
        scores = np.zeros(self.n, np.int64)
        for _, of_unit in units[below:]:
            for term in of_unit:
                docs, impacts = self.list_of(term)
                scores[docs] += impacts
        found = np.flatnonzero(scores)
        for bound, of_unit in reversed(units[:below]):
            found = found[scores[found] + reach >= least]
            if not len(found):
                break
            for term in of_unit:
                docs, impacts = self.list_of(term)
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                scores[found] += np.where(docs[at] == found, impacts[at], 0)
            reach -= bound
        found = found[scores[found] >= least]
        return found, scores[found]


def best_first(row: tuple[int, object]) -> tuple:
    """Higher scores first, then smaller keys, NULL last."""
    score, key = row
    return -score, key is None, key


def search_blocks(batches: Iterator[pa.RecordBatch], queries: list[Query], stats: Statistics, common: Sequence[int], k: int) -> dict[int, list]:
    """The best ``k`` (score, key) of each query among all documents of the batches."""
    best: dict[int, list] = {q.number: [] for q in queries}
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            terms, times = (part[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "times"))
            lengths = part["terms"].value_lengths().to_numpy(zero_copy_only=False)
            block = Block(stats, part["n"].to_numpy(), terms, times, np.repeat(np.arange(part.num_rows), lengths), common)
            keys = part["key"]
            for number, wanted in queries:
                top = best[number]
                docs, scores = block.search(wanted, top[-1][0] if len(top) == k else 1)
                if len(docs) > k:  # more can only matter if they tie with the k-th
                    docs = docs[scores >= np.partition(scores, -k)[-k]]
                    scores = scores[scores >= np.partition(scores, -k)[-k]]
                if len(docs):
                    top = [*top, *zip(scores.tolist(), keys.take(pa.array(docs)).to_pylist())]
                    best[number] = sorted(top, key=best_first)[:k]
    return best


def rank(
    documents: DataFrame, queries: DataFrame, k: int = 10, *, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of each query: its key, ``rank`` from 1, the document's key and ``score``.

    A document's score sums, over the distinct terms of the query that it holds, the weight of the term times
    a share that grows with its occurrences and falls with the document's length. Only scores above 0 count;
    equal ones are ranked by the smaller key, NULL last. Texts that are NULL or without terms are never found
    and find nothing. Each row of ``queries`` is a query of its own, also when keys repeat, and each row of
    ``documents`` a document.
    """
    ready_for_python(documents.sparkSession)
    queries = stage(queries.select(F.col(query_key).alias("key"), F.col(query_text).alias("text")), "queries")
    passes = ceil(queries.count() / QUERIES_PER_PASS) or 1
    dealt = F.pmod(F.xxhash64("key", "text"), F.lit(passes))
    found = None
    for number in range(passes):
        # A few thousand queries at a time are sent to the tasks.
        rows = queries.where(dealt == number).collect()
        part = rank_pass(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), [r["text"] for r in rows], k)
        names = documents.sparkSession.createDataFrame([(i, r["key"]) for i, r in enumerate(rows)], f"query int, query_key {queries.schema['key'].dataType.simpleString()}")
        part = part.join(F.broadcast(names), "query").select(F.col("query_key").alias(query_key), "rank", F.col("key").alias(key), "score")
        found = part if found is None else found.union(part)
    return found


def rank_pass(documents: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """``query`` (place in ``texts``), ``rank``, ``key`` and ``score`` of the best documents of a few thousand queries."""
    wanted = [dict.fromkeys(terms_of(text)) for text in texts]
    numbers = {t: i for i, t in enumerate(dict.fromkeys(t for terms in wanted for t in terms))}
    kind = documents.schema["key"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, times = [], [0], [], []
            for text in batch["text"]:
                held = Counter(terms_of(text.as_py()))
                sizes.append(held.total())
                for term in held.keys() & numbers.keys() if len(held) > len(numbers) else held:
                    if (n := numbers.get(term)) is not None:
                        terms.append(n)
                        times.append(held[term])
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c, pa.int32())) for c in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), *lists], ["key", "n", "terms", "times"])

    counted = stage(documents.mapInArrow(count, f"key {kind}, n bigint, terms array<int>, times array<int>").where("n > 0"), "term_counts")
    totals = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each term of the queries at most.
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [floor(1000 * log((2 * totals[0] + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(numbers))]
    stats = Statistics(*totals, weights)
    queries = [Query(i, tuple(numbers[t] for t in terms)) for i, terms in enumerate(wanted) if terms]
    asked = Counter(t for q in queries for t in q.terms)
    common = sorted(holders, key=lambda t: (-holders[t] * asked[t], t))[:COMMON]

    schema = pa.schema([("query", pa.int32()), ("key", to_arrow_type(documents.schema["key"].dataType)), ("score", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, top in search_blocks(batches, queries, stats, common, k).items():
            if top:
                yield pa.RecordBatch.from_pylist([{"query": number, "key": key, "score": score} for score, key in top], schema)

    best = counted.where(F.size("terms") > 0).mapInArrow(search, f"query int, key {kind}, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "key", "score")
