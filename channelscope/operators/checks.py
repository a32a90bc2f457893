"""Checks of the declared table rules, which Parquet tables do not enforce.

The warehouse declares NOT NULL columns, text lengths in bytes, 32-bit
counters, primary keys and foreign keys. These operators count or list the
rows that break each rule. Every check is one aggregation or one anti-join per
table, never a per-row scan from the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -2147483648, 2147483647

# Declared rules per table, as (column, rule, limit): not_null, max_bytes <limit>, int32.
COLUMN_RULES = {
    "videos_fact": [
        ("video_id", "not_null", None), ("video_id", "max_bytes", 11),
        ("views_count", "int32", None), ("likes_count", "int32", None),
        ("comments_count", "int32", None), ("favourite_count", "int32", None),
    ],
    "videos_dim": [
        ("video_id", "not_null", None), ("video_id", "max_bytes", 11),
        ("channel_id", "max_bytes", 24), ("title", "max_bytes", 255),
    ],
    "channels_fact": [
        ("channel_id", "max_bytes", 24), ("view_count", "int32", None),
        ("subscriber_count", "int32", None), ("video_count", "int32", None),
        ("title", "max_bytes", 255),
    ],
    "channels_dim": [
        ("channel_id", "not_null", None), ("channel_id", "max_bytes", 24),
        ("channel_title", "max_bytes", 255),
    ],
}


def _breaks(column: str, rule: str, limit: int | None) -> F.Column:
    c = F.col(column)
    if rule == "not_null":
        return c.isNull()
    if rule == "max_bytes":
        return c.isNotNull() & (F.octet_length(c) > limit)
    return c.isNotNull() & ~c.between(INT32_MIN, INT32_MAX)


def column_violations(table: DataFrame, table_name: str, rules: Sequence[tuple]) -> DataFrame:
    """One row per rule with the number of rows of ``table`` breaking it (one pass)."""
    counts = table.agg(
        *[F.count_if(_breaks(c, r, n)).alias(f"v{i}") for i, (c, r, n) in enumerate(rules)]
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"v{i}").alias("violations"))
        for i, (c, r, _) in enumerate(rules)
    ]
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*entries)))


def duplicate_keys(table: DataFrame, table_name: str, id_col: str, time_col: str | None) -> DataFrame:
    """Key values held by more than one row: ``table_name``, ``id``, ``datetime``, ``copies``."""
    keys = [id_col] + ([time_col] if time_col else [])
    dup = table.where(F.col(id_col).isNotNull()).groupBy(*keys).count().where(F.col("count") > 1)
    when = F.col(time_col) if time_col else F.lit(None).cast("timestamp_ntz")
    return dup.select(
        F.lit(table_name).alias("table_name"), F.col(id_col).alias("id"), when.alias("datetime"),
        F.col("count").alias("copies"),
    )


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, relationship: str) -> DataFrame:
    """Distinct non-NULL child keys without a parent row, with how many child rows hold each."""
    counts = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("child_key")).count()
    parents = parent.select(F.col(parent_key).alias("child_key")).where(F.col("child_key").isNotNull())
    return counts.join(parents, "child_key", "left_anti").select(
        F.lit(relationship).alias("relationship"), "child_key", F.col("count").alias("child_rows")
    )
