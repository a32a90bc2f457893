"""Streamed reports: equal to the batch result however often the stream stops, and with state that does not stay."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from helpers import bag, duck_for, write_tables
from pyspark.sql import Window
from pyspark.sql import functions as F

from channelscope.plans import live
from channelscope.streaming import view_drops
from channelscope.streaming.changes import page_stream


def in_parts(spark, tables_dir, folder, parts):
    """The page tables cut by time of landing; each call of the result lets the next part of both land."""
    for name in ("video_pages", "channel_pages"):
        rows = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        dealt = rows.withColumn("part", F.ntile(parts).over(Window.orderBy("landed_at", "path")))
        for i in range(1, parts + 1):
            dealt.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{folder}/staging/{name}{i}")
        os.makedirs(f"{folder}/{name}.parquet")

    def land(i):
        for name in ("video_pages", "channel_pages"):
            staged = f"{folder}/staging/{name}{i}"
            file = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
            os.rename(f"{staged}/{file}", f"{folder}/{name}.parquet/part-{i}.parquet")

    return land


@pytest.mark.parametrize("name", ["streaming_run_volume", "streaming_view_drops"])
def test_restarts_change_nothing(spark, tables_dir, scratch, name):
    land = in_parts(spark, tables_dir, scratch, 5)
    job, work = getattr(live, name), f"{scratch}/work"
    for landed in ((1, 2), (3,), (4, 5), ()):
        for i in landed:
            land(i)
        found = job(spark, scratch, work, max_files_per_trigger=1)
    assert bag(found.collect()) == bag(duck_for(tables_dir).execute(getattr(live, f"{name.upper()}_SQL")).fetchall())


def test_a_late_run_between_two_others_withdraws_an_alert(spark, small_tables, scratch):
    """Made-up counts 9, 5 and, landing last but run in between, 4: the first alert moves."""
    start = datetime(2026, 9, 1)
    page = lambda day, views, landed: {
        "path": f"h_video_page_1_{start + timedelta(days=day):%Y%m%d%H%M%S}.json", "landed_at": start + timedelta(days=landed),
        "items": [{"id": "v", "statistics": {"viewCount": views}}],
    }
    empty = write_tables(spark, small_tables, f"{scratch}/tables")
    schema = spark.read.parquet(f"{empty}/video_pages.parquet").schema
    states = []
    for rows in ([page(0, "9", 0), page(2, "5", 2)], [page(1, "4", 3)], [page(3, "1", 20)], [page(40, None, 40), page(41, "0", 41)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{empty}/video_pages.parquet")
        found = live.streaming_view_drops(spark, empty, f"{scratch}/work").collect()
        states.append({(r["datetime"].day, r["views_count"], r["prev_views_count"], r["views_lost"]) for r in found})
    assert states == [{(3, 5, 9, 4)}, {(2, 4, 9, 5)}, {(2, 4, 9, 5)}, {(2, 4, 9, 5)}]


def test_odd_counts_give_the_alerts_of_all_rows_together(spark, small_tables, scratch):
    """Made-up counts: repeats, gaps of just a week, several counts of a run, NULLs, and runs on both sides of any border of weeks."""
    start, dealt = datetime(2026, 9, 1, 6), random.Random(7)

    def page(day, landed, **views):
        items = [{"id": None if video == "none" else video, "statistics": {"viewCount": v}} for video, v in views.items()]
        path = f"h_video_page_1_{start + timedelta(days=day):%Y%m%d%H%M%S}.json"
        return {"path": path, "landed_at": start + timedelta(days=landed), "items": items}

    counts = lambda: {video: dealt.choice(["3", "4", "5", " 6 ", "x", None]) for video in ("a", "b", "none")}
    pages = [page(day, day + dealt.choice([0, 1, 7, 8]), **counts()) for day in range(50) for _ in range(dealt.choice([0, 1, 1, 2]))]
    pages += [page(day, day, week=str(99 - day)) for day in (0, 7, 14, 21, 29, 36)] + pages[:9]
    pages += [{"path": "h_video_page_1_20261301000000.json", "landed_at": start, "items": [{"id": "a"}]}, dict(page(3, 3), items=None)]
    pages.sort(key=lambda p: p["landed_at"])
    folder = write_tables(spark, small_tables, f"{scratch}/tables", video_pages=pages[:30])
    live.streaming_view_drops(spark, folder, f"{scratch}/work")
    rows = spark.createDataFrame(pages[30:], spark.read.parquet(f"{folder}/video_pages.parquet").schema)
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/video_pages.parquet")
    found = bag(live.streaming_view_drops(spark, folder, f"{scratch}/work").collect())
    con = duck_for(small_tables)
    con.execute(f"CREATE OR REPLACE VIEW video_pages AS SELECT * FROM read_parquet('{folder}/video_pages.parquet/*.parquet')")
    assert found == bag(con.execute(live.STREAMING_VIEW_DROPS_SQL).fetchall())
    assert sum(row[0] == "week" for row in found) == 4 and {row[0] for row in found} == {"a", "b", "week"}


def test_view_drops_are_found_without_python(spark, small_tables):
    counts = view_drops.landed_counts(page_stream(spark, small_tables, "video_pages"))
    plan = view_drops.find_drops(counts)._jdf.queryExecution().analyzed().toString()
    assert "collect_set" in plan and "python" not in plan.lower() and "pandas" not in plan.lower()


def test_finished_hours_and_idle_videos_leave_the_state(spark, tables_dir, scratch):
    land = in_parts(spark, tables_dir, scratch, 4)
    kept = {"files": [], "drops": []}
    for i in range(1, 5):
        land(i)
        live.streaming_run_volume(spark, scratch, f"{scratch}/volume")
        live.streaming_view_drops(spark, scratch, f"{scratch}/drops")
        for name, checkpoint in (("files", "volume/checkpoints/files"), ("drops", "drops/checkpoint")):
            kept[name].append(spark.read.format("statestore").load(f"{scratch}/{checkpoint}").count())
    total = live.streaming_run_volume(spark, scratch, f"{scratch}/volume").agg(F.sum(F.col("video_files") + F.col("channel_files"))).first()[0]
    assert kept["files"][-1] < total / 2 and kept["drops"][-1] > 0
