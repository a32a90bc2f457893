"""Files really written and read back: CSV, JSON pages, zones, loads and the daily rebuild."""

from __future__ import annotations

import datetime
import os
from pathlib import Path

from helpers import bag, empty_as_null
from pyspark.sql import functions as F

from channelscope.plans import exports, transform
from channelscope.sources import files

AWKWARD = [
    ("v1", "UCa", datetime.datetime(2026, 1, 2, 3, 4, 5, 123456), 'Rain, "again"'),
    ("v2", "UCa", None, "line one\nline two"),
    ("v3", None, datetime.datetime(2026, 1, 2), "  outer spaces  "),
    ("v4", "UCb", datetime.datetime(2026, 1, 3), "back\\slash 新闻 தமிழ் 🎬"),
    ("v5", "UCb", datetime.datetime(2026, 1, 4), ""),
    ("v6", "UCb", datetime.datetime(2026, 1, 5), None),
]


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    df = spark.createDataFrame(AWKWARD, "video_id STRING, channel_id STRING, published_at TIMESTAMP_NTZ, title STRING")
    path = exports.export_table(df, "videos_dim", scratch)
    back = files.read_csv(spark, path, schema="video_id STRING, channel_id STRING, published_at TIMESTAMP_NTZ, title STRING")
    assert bag(empty_as_null(back.collect())) == bag(empty_as_null(df.collect()))
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")), encoding="utf-8") as fh:
        assert fh.readline().strip() == "video_id,channel_id,published_at,title"


def test_exported_text_is_quoted_where_tools_could_change_it(spark, scratch):
    schema = "video_id STRING, channel_id STRING, published_at TIMESTAMP_NTZ, title STRING"
    path = exports.export_table(spark.createDataFrame(AWKWARD, schema).coalesce(1), "videos_dim", scratch)
    texts = []
    for name in [f for f in os.listdir(path) if f.startswith("part-")]:
        with open(os.path.join(path, name), encoding="utf-8", newline="") as fh:
            texts.append(fh.read())
    header = "video_id,channel_id,published_at,title\n"
    assert sorted(texts, key=len) == [
        header,
        header
        + 'v1,UCa,2026-01-02 03:04:05.123456,"Rain, ""again"""\n'
        + 'v2,UCa,,"line one\nline two"\n'
        + 'v3,,2026-01-02 00:00:00.000000,"  outer spaces  "\n'
        + "v4,UCb,2026-01-03 00:00:00.000000,back\\slash 新闻 தமிழ் 🎬\n"
        + 'v5,UCb,2026-01-04 00:00:00.000000,""\n'
        + "v6,UCb,2026-01-05 00:00:00.000000,\n",
    ]


def test_an_empty_table_exports_its_header(spark, scratch):
    empty = spark.createDataFrame([], "channel_id STRING, channel_title STRING, channel_description STRING")
    path = exports.export_table(empty, "channels_dim", scratch)
    back = files.read_csv(spark, path)
    assert back.columns == ["channel_id", "channel_title", "description"] and back.count() == 0


def test_load_handles_decimal_counters_and_appends(spark, scratch):
    csv_dir = os.path.join(scratch, "csv")
    os.makedirs(csv_dir)
    with open(os.path.join(csv_dir, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("video_id,views_count,likes_count,comments_count,favourite_count,datetime\n")
        fh.write("v1,12.0,,3,0.0,2026-01-02 06:00:00.000000\n")
        fh.write('v2,3000000000,7,12.5,1,"2026-01-02 06:00:00.000000"\n')
    table = os.path.join(scratch, "videos_fact")
    exports.load_csv_folder(spark, csv_dir, "videos_fact", table)
    rows = {r["video_id"]: tuple(r)[1:5] for r in spark.read.parquet(table).collect()}
    assert rows == {"v1": (12, None, 3, 0), "v2": (3000000000, 7, None, 1)}
    exports.load_csv_folder(spark, csv_dir, "videos_fact", table)
    assert spark.read.parquet(table).count() == 4


def test_channel_dim_header_lands_by_position(spark, small_tables, scratch):
    built = exports._built(spark, small_tables, "channels_dim")
    loaded = exports.load_channel_dim_csv(spark, small_tables, scratch)
    assert loaded.columns == ["channel_id", "channel_title", "channel_description"]
    assert bag(empty_as_null(loaded.collect())) == bag(empty_as_null(built.collect()))


def test_fact_exports_equal_built_rows(spark, small_tables, scratch):
    for name, job in (("videos_fact", exports.write_video_fact_csv), ("channels_fact", exports.write_channel_fact_csv),
                      ("videos_dim", exports.write_video_dim_csv)):
        built = exports._built(spark, small_tables, name)
        back = job(spark, small_tables, os.path.join(scratch, name))
        assert bag(empty_as_null(back.collect())) == bag(empty_as_null(built.collect()))


def test_raw_pages_round_trip(spark, small_tables, scratch):
    counts = exports.write_raw_pages(spark, small_tables, scratch)
    pages = spark.read.parquet(f"{small_tables}/video_pages.parquet")
    total = pages.select(F.sum(F.size("items"))).collect()[0][0]
    video = counts.where("entity = 'video'").agg(F.sum("page_count"), F.sum("item_count")).collect()[0]
    assert (video[0], video[1]) == (pages.count(), total)
    back = exports.read_raw_pages(spark, scratch, "video").select("path", F.col("items.id"), F.col("items.snippet.title"))
    original = pages.select("path", F.col("items.id"), F.col("items.snippet.title"))
    assert bag(back.collect()) == bag(original.collect())


def test_raw_pages_take_far_less_room_than_their_text(spark, small_tables, scratch):
    exports.write_raw_pages(spark, small_tables, scratch)
    pages = exports.read_raw_pages(spark, scratch, "video")
    text = pages.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    assert 0 < sum(f.stat().st_size for f in Path(scratch, "entity=video").rglob("part-*")) < text / 3


def test_raw_zone_keeps_bodies_and_replaces_only_present_dates(spark, small_tables, scratch):
    first = exports.publish_raw_zone(spark, small_tables, scratch)
    records = spark.read.parquet(f"{small_tables}/landing_files.parquet")
    lengths = {r["path"]: len(r["body"].encode("utf-8")) for r in records.collect()}
    assert {r["path"]: r["body_bytes"] for r in first.collect()} == lengths
    stored = spark.read.parquet(scratch)
    assert bag(stored.select("path", "body").collect()) == bag(records.select("path", "body").collect())
    exports.publish_raw_zone(spark, small_tables, scratch)
    assert spark.read.parquet(scratch).count() == records.count()


def test_transform_counts_equal_item_counts(spark, small_tables, scratch):
    counts = dict(transform.transform_landing(spark, small_tables, scratch).collect())
    videos = spark.read.parquet(f"{small_tables}/video_pages.parquet").select(F.sum(F.size("items"))).collect()[0][0]
    channels = spark.read.parquet(f"{small_tables}/channel_pages.parquet").select(F.sum(F.size("items"))).collect()[0][0]
    assert counts == {"videos_fact": videos, "videos_dim": videos, "channels_fact": channels, "channels_dim": channels}


def test_daily_snapshot_is_idempotent(spark, tables_dir, scratch):
    first = transform.daily_snapshot(spark, tables_dir, "2026-11-15", scratch).collect()
    other = transform.daily_snapshot(spark, tables_dir, "2026-11-16", scratch).collect()
    again = transform.daily_snapshot(spark, tables_dir, "2026-11-15", scratch).collect()
    assert bag(first) == bag(again) and len(first) > 0 and len(other) > 0
    assert {r["datetime"].date() for r in first} == {datetime.date(2026, 11, 15)}
    for table in transform.TABLE_NAMES:
        dates = {r[0] for r in spark.read.parquet(f"{scratch}/{table}").select("snapshot_date").distinct().collect()}
        assert dates == {datetime.date(2026, 11, 15), datetime.date(2026, 11, 16)}
    keys = spark.read.parquet(f"{scratch}/videos_fact").groupBy("video_id", "datetime").count()
    assert keys.where("count > 1").count() == 0


def test_processed_zone_counts(spark, small_tables, scratch):
    counts = exports.publish_processed_zone(spark, small_tables, scratch)
    per_folder = {r[0]: r[1] for r in counts.groupBy("table_folder").agg(F.sum("row_count")).collect()}
    videos = spark.read.parquet(f"{small_tables}/video_pages.parquet").select(F.sum(F.size("items"))).collect()[0][0]
    assert per_folder["video_fact"] == videos and per_folder["video_dim"] == videos


def test_report_csv_reads_back_with_inferred_types(spark, small_tables, scratch):
    back = exports.read_report_csv(spark, small_tables, scratch)
    types = dict(back.dtypes)
    assert types["published_at"] == "timestamp" and types["views_count"] == "bigint"
    report = exports.reports.channel_video_trend(spark, small_tables)
    expected = report.withColumn("published_at", F.col("published_at").cast("timestamp"))
    assert bag(empty_as_null(back.collect())) == bag(empty_as_null(expected.collect()))


def test_daily_snapshot_of_a_date_without_files(spark, small_tables, scratch):
    assert transform.daily_snapshot(spark, small_tables, "2001-01-01", scratch).count() == 0


def test_star_schema_tables_are_created_once(spark, scratch):
    from channelscope.sources.warehouse import create_star_schema

    names = create_star_schema(spark, "star_probe", f"{scratch}/star")
    assert create_star_schema(spark, "star_probe", f"{scratch}/star") == names
    types = dict(spark.table("star_probe.videos_fact").dtypes)
    assert types["views_count"] == "bigint" and types["datetime"] == "timestamp_ntz"
    assert spark.table("star_probe.channels_dim").columns == ["channel_id", "channel_title", "channel_description"]
