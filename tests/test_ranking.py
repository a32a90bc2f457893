"""Split-range ranking and top lists against plain window functions, on rows built here."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F

from channelscope.operators import ranking


def skewed_rows(spark, n=4000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{i % 23}")
        value = None if i % 29 == 0 else rnd.choice([rnd.randint(0, 50), rnd.randint(0, 10**10)])
        rows.append((i, group, value))
    return spark.createDataFrame(rows, "id INT, grp STRING, value BIGINT")


def brute_rank(df, descending=True, nulls_high=True, method="rank", tie=()):
    order = ranking.sort_expr("value", descending, nulls_high)
    fn = F.rank() if method == "rank" else F.row_number()
    return df.withColumn("expected", fn.over(Window.partitionBy("grp").orderBy(order, *tie)))


def test_rank_matches_window(spark):
    df = skewed_rows(spark)
    for descending in (True, False):
        for nulls_high in (True, False):
            got = ranking.rank_within(df, "grp", "value", descending=descending, nulls_high=nulls_high, ranges=8)
            joined = got.join(brute_rank(df, descending, nulls_high).select("id", "expected"), "id")
            assert joined.where(F.col("ranking") != F.col("expected")).count() == 0
            assert joined.count() == df.count()


def test_row_number_with_tie_break_matches_window(spark):
    df = skewed_rows(spark)
    tie = [F.col("id").asc()]
    got = ranking.number_within(df, "grp", "value", tie, ranges=8)
    expected = brute_rank(df, method="row_number", tie=tie).select("id", "expected")
    assert got.join(expected, "id").where(F.col("pos") != F.col("expected")).count() == 0


def test_top_within_keeps_ties(spark):
    df = skewed_rows(spark)
    for k in (1, 3):
        got = {r["id"] for r in ranking.top_within(df, "grp", "value", k=k).collect()}
        expected = {r["id"] for r in brute_rank(df).where(F.col("expected") <= k).collect()}
        assert got == expected


def test_top_overall_matches_global_rank(spark):
    rows = [(i, v) for i, v in enumerate([5, 9, 9, 1, None, 7, 9, 3, 3, 2])]
    df = spark.createDataFrame(rows, "id INT, value BIGINT")
    for k in (1, 2, 4, 5, 20):
        got = {(r["id"], r["ranking"]) for r in ranking.top_overall(df, "value", k).collect()}
        ranked = df.where(F.col("value").isNotNull()).withColumn("r", F.rank().over(Window.orderBy(F.col("value").desc())))
        expected = {(r["id"], r["r"]) for r in ranked.where(F.col("r") <= k).collect()}
        assert got == expected


def test_equal_values_are_one_row_from_the_first_count_on(spark):
    df = spark.range(5000).selectExpr("'hot' as grp", "if(id % 10 = 0, id, NULL) as value")
    values = ranking.values_within(df, "grp", "value", F.col("value").desc_nulls_first(), ranges=8)
    rows = {r["value"]: (r["rows"], r["rows_before"]) for r in values.collect()}
    assert len(rows) == 501 and rows[None] == (4500, 0) and rows[4990] == (1, 4500) and rows[0] == (1, 4999)


def test_median_matches_the_sorted_middle(spark):
    df = skewed_rows(spark)
    got = {r["grp"]: r["median"] for r in ranking.median_within(df, "grp", "value").collect()}
    groups = {}
    for r in df.where("value IS NOT NULL").collect():
        groups.setdefault(r["grp"], []).append(r["value"])
    assert got == {g: statistics.median(map(float, v)) for g, v in groups.items()}
    assert ranking.median_within(df.where("value IS NULL"), "grp", "value").count() == 0
