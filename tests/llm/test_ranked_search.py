"""Ranked search against scoring every document, on small rows and on the tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from channelscope.llm import queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(documents: list[tuple], items: list[tuple], k: int) -> Counter:
    """(item, rank, document, score), every document scored."""
    held = [(key, Counter(terms(text))) for key, text in documents]
    held = [(key, c) for key, c in held if c]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scored = []
        for key, c in held:
            m = 100 - 90 + (90 * c.total() * n) // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c
            )
            scored += [(-score, key is None, key)] * (score > 0)
        rows += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return Counter(rows)


@pytest.mark.parametrize("name", ["documents", "odd_documents", "no_documents"])
def test_ranks_equal_scoring_every_document(spark, request, small_tables, name):
    df = request.getfixturevalue(name)
    items = [tuple(r) for r in queries.table(spark, small_tables, "benchmark").select("item_id", "text").collect()]
    items += [(None, "same TEXT"), (1, None), (1, "éa, a"), (2, ""), (2, "nowhere-to-be-found")]  # made up
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.rank(df.repartition(3), asked, k=4).collect()
    assert Counter(map(tuple, found)) == plain([(r["doc_id"], r["text"]) for r in df.collect()], items, 4)


def test_blocks_skip_by_joint_bounds_without_loss(monkeypatch, spark, tables_dir):
    """Small blocks, so that later ones are searched with a high score to beat."""
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", 15)
    df, asked = queries.table(spark, tables_dir, "documents"), queries.table(spark, tables_dir, "benchmark")
    found = Counter(map(tuple, ranked_search.rank(df, asked).collect()))
    assert found == plain([(r["doc_id"], r["text"]) for r in df.collect()], [tuple(r) for r in asked.select("item_id", "text").collect()], 10)


def test_a_pair_that_never_meets_lowers_the_bound():
    """Two common terms are never in one document, so together they cannot beat a score between one impact and two."""
    import numpy as np

    stats = ranked_search.Statistics(100, 1000, [1000, 1000, 3000])
    of, held = np.arange(40), np.array([0, 1] * 20)
    block = ranked_search.Block(stats, np.full(40, 10), held, np.ones(40, np.int64), of, [0, 1])
    one = block.highest[0]
    assert block.units([0, 1]) == [(one, (1, 0))] or block.units([0, 1]) == [(one, (0, 1))]
    assert [len(x) for x in block.search([0, 1], one + 1)] == [0, 0] and len(block.search([0, 1], one)[0]) == 40
