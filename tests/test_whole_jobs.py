"""Jobs that run from raw files or tables to a finished result: raw folders, star loads, fetch plans, refreshes."""

from __future__ import annotations

import datetime
import json
import os

from helpers import bag

from channelscope.plans import exports, incremental, reports, selection, transform
from channelscope.sources import landing
from channelscope.sources import tables as tables_of

STAMP = "20261201060000"


def write(folder, path, text):
    target = os.path.join(folder, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8") as file:
        file.write(text)


def test_raw_folder_feeds_the_tables(spark, scratch):
    # Made-up pages: counters as text, one of them missing, and files that cannot be used.
    video = lambda i, **counts: {"id": f"v{i}", "snippet": {"title": f"Title {i}"}, "statistics": counts}
    pages = {
        f"a b/näme+1%20_video_page_1_{STAMP}.json": {"items": [video(1, viewCount="5"), video(2, viewCount="7"), video(3)], "new": 1},
        f"x/two_video_page_2_{STAMP}.json": {"items": []},
        f"x/two_video_page_3_{STAMP}.json": {"items": [video(4)]},
        f"x/two_channel_{STAMP}.json": {"items": [{"id": "c1", "statistics": {"viewCount": "9"}}]},
    }
    for path, page in pages.items():
        write(f"{scratch}/raw", path, json.dumps(page, indent=1))
    write(f"{scratch}/raw", f"x/cut_channel_{STAMP}.json", '{"items": [')
    write(f"{scratch}/raw", "notes.txt", "nothing")
    # Spark's readers pass over these.
    hidden = f".old/x/_under_channel_{STAMP}.json"
    write(f"{scratch}/raw", hidden, json.dumps({"items": [{"id": "c2", "brandingSettings": {"channel": {"title": "é"}}}]}))
    write(f"{scratch}/raw", "x/.DS_Store", "")
    found = transform.transform_raw_folder(spark, f"{scratch}/raw", f"{scratch}/out")
    one, two, three, channel = pages
    assert {tuple(r) for r in found.collect()} == {
        (one, "videos_fact", 3, 12), (one, "videos_dim", 3, None), (two, "videos_fact", 0, None), (two, "videos_dim", 0, None),
        (three, "videos_fact", 1, None), (three, "videos_dim", 1, None),
        (channel, "channels_fact", 1, 9), (channel, "channels_dim", 1, None), (hidden, "channels_fact", 1, None), (hidden, "channels_dim", 1, None),
    }
    read = lambda name: spark.read.parquet(f"{scratch}/out/{name}")
    assert bag(read("videos_fact").select("video_id", "views_count").collect()) == bag([("v1", 5), ("v2", 7), ("v3", None), ("v4", None)])
    assert {r["channel_title"] for r in read("channels_dim").collect()} == {None, "é"}
    assert {tuple(r) for r in read("quarantine").select("path", "reason").collect()} == {
        (f"x/cut_channel_{STAMP}.json", "invalid_json"), ("notes.txt", "unrouted"), ("x/.DS_Store", "unrouted")
    }


def test_raw_bodies_are_read_unchanged(spark, scratch):
    write(scratch, "deep/er/file.json", "{\r\n \"a\": 1}\n\n")
    assert [(r["path"], r["body"]) for r in landing.read_raw_folder(spark, scratch).collect()] == [
        ("deep/er/file.json", "{\n \"a\": 1}\n\n".replace("{\n", "{\r\n"))
    ]


def test_star_schema_shows_every_loaded_row(spark, small_tables, scratch):
    options = {"database": f"star_{os.path.basename(scratch).replace('-', '_').lower()}", "out_dir": scratch}
    once = {(r["table_name"], r["snapshot_date"]): r for r in exports.load_star_schema(spark, small_tables, **options).collect()}
    for table in exports.EXPORTS:
        built = exports._built(spark, small_tables, table)
        assert sum(r["row_count"] for (name, _), r in once.items() if name == table) == built.count()
        if table.endswith("_dim"):
            row = once[table, None]
            assert row["ids"] == built.select(built.columns[0]).distinct().count() and row["views_total"] is None
    twice = exports.load_star_schema(spark, small_tables, **options).collect()
    assert len(twice) == len(once)
    for row in twice:
        before = once[row["table_name"], row["snapshot_date"]]
        assert row["ids"] == before["ids"] and row["row_count"] == 2 * before["row_count"]
        assert row["views_total"] == (None if before["views_total"] is None else 2 * before["views_total"])


def fetch_tables(spark, folder):
    """Three registered channels: one with three videos, one without any, one without a handle."""
    at = lambda day: datetime.datetime(2026, 11, day)
    channel = lambda c, url: {"id": c, "snippet": {"customUrl": url}, "brandingSettings": {"channel": {"title": c}}}
    spark.createDataFrame([("A", "a"), ("A again", "a"), ("B", "b"), ("C", "c"), ("D", "d")], "channel_name string, channel_id string").write.parquet(f"{folder}/channel_registry.parquet")
    spark.createDataFrame(
        [("old_channel_20261101060000.json", at(1), [channel("a", "@old"), channel("b", "@bee")]),
         ("new_channel_20261102060000.json", at(2), [channel("a", "@new"), channel("b", None), channel("c", None)])],
        "path string, landed_at timestamp, items array<struct<id: string, snippet: struct<customUrl: string>, "
        "brandingSettings: struct<channel: struct<title: string, description: string>>>>",
    ).write.parquet(f"{folder}/channel_pages.parquet")
    video = lambda v, published: {"kind": selection.VIDEO_KIND, "id": v, "snippet": {"channelId": "a", "publishedAt": published, "title": v}}
    items = [video("v1", at(1)), video("v2", at(1)), video("v3", datetime.datetime(2020, 1, 1)), video("v4", None), video("v0", at(2))]
    spark.createDataFrame(
        [("x_video_page_1_20261102060000.json", at(2), items)],
        "path string, landed_at timestamp, items array<struct<kind: string, id: string, snippet: struct<channelId: string, publishedAt: timestamp, title: string>>>",
    ).write.parquet(f"{folder}/video_pages.parquet")


def test_fetch_plan(spark, scratch):
    fetch_tables(spark, scratch)
    plan = lambda size: {tuple(r) for r in selection.plan_fetch_run(spark, scratch, page_size=size).collect()}
    channels = {("a", f"new_channel_{STAMP}", None, None, None), ("b", f"bee_channel_{STAMP}", None, None, None)}
    empty = ("b", f"bee_video_page_1_{STAMP}", 1, 0, "")
    page = lambda n, *ids: ("a", f"new_video_page_{n}_{STAMP}", n, len(ids), ",".join(ids))
    assert plan(2) == channels | {empty, page(1, "v0", "v1"), page(2, "v2")}
    assert plan(50) == channels | {empty, page(1, "v0", "v1", "v2", "v3", "v4")}


def test_refresh_twice_changes_nothing(spark, small_tables, scratch):
    tables = ("videos_fact", "videos_dim", "channels_fact", "channels_dim", "reports/subscriber_history")
    read = lambda name: (spark.read.option("header", True).csv if "/" in name else spark.read.parquet)(f"{scratch}/{name}")
    first = incremental.refresh_reports(spark, small_tables, scratch)
    kept = {name: bag(read(name).collect()) for name in tables}
    assert bag(incremental.refresh_reports(spark, small_tables, scratch).collect()) == bag(first.collect())
    assert {name: bag(read(name).collect()) for name in tables} == kept
    unusable = landing.quarantined(landing.parse_landing(tables_of.landing_files(spark, small_tables)))
    assert unusable.count() and bag(read("quarantine").collect()) == bag(unusable.collect())
    merged = reports.top_viewed_report(read("videos_fact"), read("videos_dim"), read("channels_dim"))
    assert bag(first.collect()) == bag(merged.collect())
    assert {os.path.basename(f) for f in os.listdir(f"{scratch}/reports")} == {
        "top_viewed_videos", "channel_video_trend", "subscriber_history", "video_count_history"
    }
