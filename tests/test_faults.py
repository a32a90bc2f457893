"""Inputs and failures that once gave wrong results."""

from __future__ import annotations

import datetime

import pytest
from helpers import bag
from pyspark.sql import functions as F

from channelscope.functions.stamps import published_wall_time
from channelscope.plans import exports, incremental, selection, transform
from channelscope.sources import landing, warehouse


def test_streams_read_tables_of_many_files(spark, small_tables, scratch):
    records = spark.read.parquet(f"{small_tables}/landing_files.parquet")
    records.repartition(3).write.parquet(f"{scratch}/many/landing_files.parquet")
    records.where("false").write.parquet(f"{scratch}/none/landing_files.parquet")
    for job in (incremental.incremental_ingest, incremental.incremental_channel_ingest, incremental.streaming_top_viewed):
        one = bag(job(spark, small_tables).collect())
        assert one and bag(job(spark, f"{scratch}/many").collect()) == one
        assert job(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize(
    ("body", "whole"),
    [('{"items": []}', True), (' {"a": {"b": [1]}} ', True), ('{"items": []}]', False), ('{"items": []}] garbage', False),
     ('{"items": []}}', False), ('{"a": 1},{"b": 2}', False), ('{"a": 1}, "c": {}', False), ("[{}]", False), ('{"items": [', False), ("{}", True)],
)
def test_bodies_are_one_json_object(spark, body, whole):  # made-up bodies, some deliberately broken
    assert spark.createDataFrame([(body,)], "b STRING").select(landing.one_json_object(F.col("b"))).first()[0] is whole


def test_publish_times(spark):
    cases = {"2026-11-24T17:47:16Z": datetime.datetime(2026, 11, 24, 17, 47, 16), "2026-11-24t17:47:16.5+01:00": datetime.datetime(2026, 11, 24, 16, 47, 16, 500000),
             "10:20:30": None, "2026": None, "2026-11-24": None, "2026-02-30T00:00:00Z": None}
    df = spark.createDataFrame([(c,) for c in cases], "t STRING")
    assert {r[0]: r[1] for r in df.select("t", published_wall_time(F.col("t"))).collect()} == cases


def test_cutoff_is_stated_in_utc(spark, small_tables):
    plan = selection.published_within(spark, small_tables)._jdf.queryExecution().analyzed().toString()
    assert "2026-12-01 06:00:00" in plan


def test_whole_seconds_load(spark, scratch):
    spark.createDataFrame([("video_id,c,published_at,title",), ("v1,c,2026-01-02 06:00:00,t",)], "value STRING").coalesce(1).write.text(f"{scratch}/csv")
    exports.load_csv_folder(spark, f"{scratch}/csv", "videos_dim", f"{scratch}/table")
    assert spark.read.parquet(f"{scratch}/table").first()["published_at"] == datetime.datetime(2026, 1, 2, 6)


def test_numeric_titles_stay_text(spark, small_tables, scratch, monkeypatch):
    report = exports.reports.channel_video_trend(spark, small_tables).withColumn("video_title", F.lit("007")).withColumn("published_at", F.lit(None).cast("timestamp_ntz"))
    monkeypatch.setattr(exports.reports, "channel_video_trend", lambda *_: report)
    back = exports.read_report_csv(spark, small_tables, scratch)
    assert dict(back.dtypes)["published_at"] == "timestamp" and {r["video_title"] for r in back.collect()} == {"007"}


def test_a_rerun_without_rows_empties_the_date(spark, tables_dir, scratch):
    day, other = "2026-11-15", "2026-11-16"
    for run_date in (day, other):
        transform.daily_snapshot(spark, tables_dir, run_date, scratch)
    for name in ("video_pages", "channel_pages"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").where("false").write.parquet(f"{scratch}/empty/{name}.parquet")
    transform.daily_snapshot(spark, f"{scratch}/empty", day, scratch)
    for table in transform.TABLE_NAMES:
        dates = {str(r[0]) for r in spark.read.parquet(f"{scratch}/{table}").select("snapshot_date").distinct().collect()}
        assert dates == {other}


def test_a_broken_merge_loses_nothing(spark, scratch, monkeypatch):
    schema = "id STRING, datetime TIMESTAMP_NTZ"
    make = lambda *ids: spark.createDataFrame([(i, datetime.datetime(2026, 1, 1)) for i in ids], schema)
    merge = lambda rows: warehouse.merge_latest_rows(spark, f"{scratch}/dim", rows, "id", ["datetime"], schema)
    read = lambda: {r["id"] for r in warehouse.read_if_exists(spark, f"{scratch}/dim", schema).collect()}
    merge(make("a", "b"))
    with monkeypatch.context() as broken:
        def fail(spark, table_dir, *_):  # an overwrite that deletes the old files and dies
            make("x").where(F.raise_error(F.lit("died")).isNull()).write.mode("overwrite").parquet(table_dir)
        broken.setattr(warehouse, "_apply", fail)
        with pytest.raises(Exception, match="died"):
            merge(make("c"))
    assert read() == {"a", "b", "c"}
    merge(make("d"))
    assert read() == {"a", "b", "c", "d"}
