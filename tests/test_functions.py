"""Column expressions on small rows built by the tests, odd ones included."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from channelscope.functions import (
    cast_by_keyword,
    channel_handle,
    date_prefix,
    duration_seconds,
    format_stamp,
    lookback_cutoff,
    page_entity,
    page_handle,
    page_number,
    processed_object_key,
    run_stamp,
    stamp_time,
    stamp_time_strict,
    to_count,
)


def one_column(spark, values, ddl="v STRING"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_counters(spark):
    values = [" 7 ", "3000000000", "12.7", "abc", "", None, "-5", "+8", "99999999999999999999", "1e3"]
    got = [r[0] for r in one_column(spark, values).select(to_count(F.col("v"))).collect()]
    assert got == [7, 3000000000, None, None, None, None, -5, 8, None, None]


def test_cast_by_keyword_keeps_order_and_case(spark):
    df = spark.createDataFrame([("a", "1", "2", "3")], "video_id STRING, country STRING, viewCount STRING, likes_count STRING")
    out = cast_by_keyword(df, "count", "bigint")
    assert out.columns == df.columns
    types = dict(out.dtypes)
    assert types["country"] == "bigint" and types["likes_count"] == "bigint"
    assert types["viewCount"] == "string" and types["video_id"] == "string"


def test_run_stamp_only_from_base_name(spark):
    paths = [
        "RawData/a_video_page_1_20240901060000.json",
        "backfill_20261203061247/b_channel_20261201061247.json",
        "RawData/20240901060000/notes.json",
        "RawData/no_stamp.json",
        "RawData/x_channel_20240901060000.json.bak",
        "RawData/x_120240901060000.json",
    ]
    got = [r[0] for r in one_column(spark, paths).select(run_stamp(F.col("v"))).collect()]
    assert got == ["20240901060000", "20261201061247", None, None, None, "20240901060000"]


def test_stamp_time_validates(spark):
    stamps = ["20240901060000", "20241301000000", "20240230000000", "20240229235959", "20240101006000",
              "20240101240000", None]
    got = [r[0] for r in one_column(spark, stamps).select(stamp_time(F.col("v"))).collect()]
    assert got == [datetime.datetime(2024, 9, 1, 6, 0), None, None, datetime.datetime(2024, 2, 29, 23, 59, 59),
                   None, None, None]


def test_strict_stamp_fails_on_impossible_time(spark):
    df = one_column(spark, ["20241301000000"])
    with pytest.raises(PySparkException):
        df.select(stamp_time_strict(F.col("v"))).collect()
    assert one_column(spark, [None]).select(stamp_time_strict(F.col("v"))).collect()[0][0] is None


def test_run_labels_and_cutoff(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2026, 9, 3, 6, 4, 5),), (datetime.datetime(2024, 3, 1, 0, 0, 0, 120),)], "t TIMESTAMP_NTZ"
    )
    rows = df.select(format_stamp(F.col("t")), date_prefix(F.col("t")), lookback_cutoff(F.col("t"), 365)).collect()
    assert tuple(rows[0]) == ("20260903060405", "2026/09/03/", "2025-09-03T06:04:05Z")
    assert tuple(rows[1]) == ("20240301000000", "2024/03/01/", "2023-03-02T00:00:00.000120Z")


def test_routing_by_anchored_suffix(spark):
    paths = [
        "RawData/videonews_channel_20240901060000.json",
        "RawData/channelhub_video_page_12_20240901060000.json",
        "backfill_20261203061247/a_video_page_2_20261202060944.json",
        "RawData/README.txt",
        "RawData/a_Channel_20240901060000.json",
        "RawData/a_video_page_x_20240901060000.json",
    ]
    df = one_column(spark, paths)
    rows = df.select(page_entity(F.col("v")), page_handle(F.col("v")), page_number(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [
        ("channel", "videonews", None),
        ("video", "channelhub", 12),
        ("video", "a", 2),
        (None, None, None),
        (None, None, None),
        (None, None, None),
    ]


def test_processed_keys(spark):
    df = one_column(spark, ["RawData/video_fan_video_page_3_20240901060000.json",
                            "RawData/x_channel_20240901060000.json", "RawData/x_channel_20241301060000.json"])
    rows = df.select(
        processed_object_key(F.col("v"), "video_fact"), processed_object_key(F.col("v"), "video_dim"),
        processed_object_key(F.col("v"), "channel_dim"),
    ).collect()
    assert tuple(rows[0]) == (
        "ProcessedData/2024/09/01/video_fact/video_fan_video_fact_page_3_20240901060000.csv",
        "ProcessedData/2024/09/01/video_dim/video_fan_video_dim_page_3_20240901060000.csv",
        None,
    )
    assert rows[1][2] == "ProcessedData/2024/09/01/channel_dim/x_channel_dim_20240901060000.csv"
    assert rows[2][2] is None


def test_durations(spark):
    values = ["PT1H2M3S", "PT45S", "P0D", "P1DT1S", "PT", "P", "1H", "PT1.5S", None, "P99999999999999999999D"]
    got = [r[0] for r in one_column(spark, values).select(duration_seconds(F.col("v"))).collect()]
    assert got == [3723, 45, 0, 86401, None, None, None, None, None, None]


def test_channel_handle(spark):
    ddl = "items ARRAY<STRUCT<snippet: STRUCT<customUrl: STRING>>>"
    df = spark.createDataFrame([([{"snippet": {"customUrl": "@Big@Hub"}}],), ([],), (None,), ([{"snippet": None}],)], ddl)
    assert [r[0] for r in df.select(channel_handle(F.col("items"))).collect()] == ["BigHub", None, None, None]
