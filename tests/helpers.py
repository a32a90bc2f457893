"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
from collections import Counter

import duckdb

PROJECT_TABLES = ("video_pages", "channel_pages", "landing_files", "channel_registry")


def norm_value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm_value(x) for x in v)
    return v


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(norm_value(x) for x in r) for r in rows)


def empty_as_null(rows):
    """Rows with empty strings turned into None (CSV cannot tell them apart)."""
    return [tuple(None if x == "" else x for x in r) for r in rows]


def duck_for(folder: str):
    """DuckDB with the tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def write_tables(spark, like: str, folder: str, **tables) -> str:
    """Write made-up rows as the tables of a folder, shaped like those in ``like``; fields left out are NULL."""
    for name in PROJECT_TABLES:
        schema = spark.read.parquet(f"{like}/{name}.parquet").schema
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
