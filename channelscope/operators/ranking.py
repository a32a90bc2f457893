"""Ranking within groups that may be very large.

A plain ``rank() OVER (PARTITION BY channel_id ...)`` sends every row of a
channel to one task. One channel can hold a third of all video snapshots, so a
full ranking places distinct values instead of rows:

1. rows are counted per group and value, which combines before the shuffle, so a
   value that a hot group repeats a million times is one row from there on;
2. the distinct values are range-partitioned by group and value. A large group
   fills many ranges, small groups share one;
3. a running sum inside each range, plus the sum over the ranges before it, gives
   the number of rows ordered before each value, and from it the rank.

The same counts give exact medians (:func:`median_within`). Row numbers deal out
rows by ranges of the value and its tie-breakers in the same way.

Top-k per group (``ranking <= k``) does not need a full ranking: a rank
window followed by that filter becomes Catalyst's ``WindowGroupLimit``, which
keeps only each partition's top rows *before* the shuffle, so a hot group is
cut down map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.session import stage

_RANGE = "_value_range"
_OFFSET = "_rows_before"


def sort_expr(value: str, descending: bool = True, nulls_high: bool = True) -> Column:
    """The ordering of ``value`` with NULL above (``nulls_high``) or below every value."""
    col = F.col(value)
    if descending:
        return col.desc_nulls_first() if nulls_high else col.desc_nulls_last()
    return col.asc_nulls_last() if nulls_high else col.asc_nulls_first()


def _dealt(df: DataFrame, group: str, order: Sequence[Column], ranges: int | None) -> DataFrame:
    """``df`` written once by ranges of group and ``order``, with the number of each row's range."""
    dealt = df.repartitionByRange(*([ranges] if ranges else []), F.col(group).asc_nulls_first(), *order)
    return stage(dealt.withColumn(_RANGE, F.spark_partition_id()), "ranges")


def _with_offset(placed: DataFrame, group: str, size: Column) -> DataFrame:
    """Add the sum of ``size`` over the group's earlier ranges; there are at most as many sums as ranges and groups."""
    before = Window.partitionBy(group).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(group, _RANGE)
        .agg(size.alias("_size"))
        .withColumn(_OFFSET, F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .select(F.col(group).alias("_offset_group"), F.col(_RANGE).alias("_offset_range"), _OFFSET)
    )
    same = F.col(group).eqNullSafe(F.col("_offset_group")) & (F.col(_RANGE) == F.col("_offset_range"))
    return placed.join(offsets, same, "left").drop("_offset_group", "_offset_range")


def values_within(df: DataFrame, group: str, value: str, order: Column, ranges: int | None = None) -> DataFrame:
    """One row per group and distinct value: ``rows`` that hold it and ``rows_before``, ordered before it.

    NULL is a value, and a NULL group is a group, like any other.
    """
    counted = df.groupBy(group, value).agg(F.count("*").alias("rows"))
    placed = _with_offset(_dealt(counted, group, [order], ranges), group, F.sum("rows"))
    before = Window.partitionBy(group, _RANGE).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("rows").over(before), F.lit(0))
    return placed.select(group, value, "rows", (F.col(_OFFSET) + inside).alias("rows_before"))


def rank_within(
    df: DataFrame, group: str, value: str, out: str = "ranking",
    descending: bool = True, nulls_high: bool = True, ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: 1 + the number of rows of the same ``group`` ordered strictly before the row by ``value``.

    Ties share a rank and leave a gap. All rows with a NULL group form one group. ``ranges`` is
    the number of ranges; without it the session's shuffle settings decide. The input is written
    to the shared folder, since it is read twice.
    """
    df = stage(df, "rank_input")
    values = values_within(df, group, value, sort_expr(value, descending, nulls_high), ranges).select(
        F.col(group).alias("_group"), F.col(value).alias("_value"), (F.col("rows_before") + 1).cast("int").alias(out)
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & F.col(value).eqNullSafe(F.col("_value"))
    return df.join(values, same, "left").drop("_group", "_value")


def number_within(
    df: DataFrame, group: str, value: str, tie_break: Sequence[Column], out: str = "pos",
    descending: bool = True, nulls_high: bool = True, ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: the position of each row within its ``group``, by ``value`` and then ``tie_break``."""
    order = [sort_expr(value, descending, nulls_high), *tie_break]
    placed = _with_offset(_dealt(df, group, order, ranges), group, F.count("*"))
    inside = F.row_number().over(Window.partitionBy(group, _RANGE).orderBy(*order))
    return placed.withColumn(out, (F.col(_OFFSET) + inside).cast("int")).drop(_OFFSET, _RANGE)


def position_within(
    df: DataFrame, group: str, value: str, out: str = "ranking", method: str = "rank", tie_break: Sequence[Column] = (), **how: bool | int | None
) -> DataFrame:
    """Add ``out`` by :func:`rank_within`, or with ``method='row_number'`` by :func:`number_within`, which take ``how``."""
    if method == "rank":
        return rank_within(df, group, value, out, **how)
    return number_within(df, group, value, tie_break, out, **how)


def median_within(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """One row per group with a non-NULL value: the exact median of ``value`` as a DOUBLE.

    The middle value, or the mean of the two middle ones. They are picked from the running
    counts of distinct values, so no task holds all values of a group.
    """
    values = values_within(df.where(F.col(value).isNotNull()), group, value, F.col(value).asc())
    values = stage(values, "median_values")
    totals = values.groupBy(group).agg(F.sum("rows").alias("_total")).withColumnRenamed(group, "_group")
    placed = values.join(totals, F.col(group).eqNullSafe(F.col("_group")))
    first, last = F.expr("(_total + 1) div 2"), F.expr("_total div 2 + 1")
    middle = (F.col("rows_before") < last) & (F.col("rows_before") + F.col("rows") >= first)
    halves = (F.min(value).cast("double") + F.max(value).cast("double")) / 2
    return placed.where(middle).groupBy(group).agg(halves.alias(out))


def top_within(
    df: DataFrame,
    group: str,
    value: str,
    k: int = 1,
    out: str = "ranking",
    descending: bool = True,
    nulls_high: bool = True,
) -> DataFrame:
    """Rows whose rank within ``group`` is at most ``k``, ties kept, with ``out``.

    Planned as a rank window plus filter, which Catalyst turns into a partial
    ``WindowGroupLimit`` before the shuffle and a final one after it.
    """
    w = Window.partitionBy(group).orderBy(sort_expr(value, descending, nulls_high))
    return df.withColumn(out, F.rank().over(w)).where(F.col(out) <= k)


def top_overall(df: DataFrame, value: str, k: int, out: str = "ranking", staged: bool = True) -> DataFrame:
    """Rows with a non-NULL ``value`` among the top ``k`` overall, ties kept.

    ``ranking`` = 1 + number of rows with a greater value. Row ``k`` of the
    descending order sets a threshold (a distributed top-k: each partition
    sends at most ``k`` values). Every row at or above the threshold has rank
    at most ``k``, and at most ``k`` distinct values lie there, so the ranks
    come from a per-value count of at most ``k`` rows, broadcast back. The
    input is read twice, so with ``staged`` it is written once first.
    """
    present = df.where(F.col(value).isNotNull())
    if staged:
        present = stage(present, "top_input")
    threshold = present.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value).alias("_threshold"))
    kept = present.join(F.broadcast(threshold), F.col(value) >= F.col("_threshold"), "inner").drop("_threshold")
    per_value = kept.groupBy(value).count()
    higher = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        value, (F.coalesce(F.sum("count").over(higher), F.lit(0)) + 1).cast("int").alias(out)
    )
    return kept.join(F.broadcast(ranks), value, "inner")
