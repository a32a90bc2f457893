"""Jobs compared with their DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import pytest

from channelscope.plans import (
    reports,
    transform,
)


def test_sorted_reports_keep_title_order(spark, tables_dir):
    rows = reports.channel_video_trend(spark, tables_dir).collect()
    titles = [r["channel_title"] for r in rows]
    present = [t for t in titles if t is not None]
    assert present == sorted(present)
    assert titles[len(present):] == [None] * (len(titles) - len(present))
