"""Repairs and purges of the star tables, on made-up pages."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

from helpers import bag, write_tables

from channelscope.plans import incremental, upkeep
from channelscope.plans.transform import snapshot_tables
from channelscope.sources import tables

DAY = datetime(2026, 9, 1)


def page(kind: str, day: int, landed: float, *items: dict) -> dict:
    stamp = DAY + timedelta(days=day, hours=6)
    return {"path": f"h_{kind}_{stamp:%Y%m%d%H%M%S}.json", "landed_at": DAY + timedelta(days=landed), "items": list(items)}


def video(name, channel="c", views="1"):
    return {"id": name, "snippet": {"channelId": channel, "title": name}, "statistics": {"viewCount": views}}


def contents(spark, folder):
    read = lambda name: spark.read.schema(f"{upkeep.SNAPSHOT_SCHEMAS[name]}, snapshot_date DATE").parquet(f"{folder}/{name}")
    return {name: bag(read(name).collect()) for name in upkeep.TABLE_NAMES}


def test_only_dates_with_late_files_are_rebuilt(spark, small_tables, scratch):
    videos = [
        page("video_page_1", 0, 0.5, video("a")), page("video_page_2", 0, 1.0, video("b"), video(None)),  # at midnight is late
        page("video_page_1", 1, 1.9, video("a")), page("video_page_1", 2, 2.5, video("a")), page("video_page_1", 2, 9, video("a")),
        dict(page("video_page_1", 3, 9, video("a")), path="h_video_page_1_20261301000000.json"),
    ]
    folder = write_tables(spark, small_tables, scratch, video_pages=videos, channel_pages=[page("channel", 4, 5.2, {"id": "c"})])
    work = f"{scratch}/warehouse"
    upkeep.rebuild_dates(spark, *[t.where(upkeep.landed_in_time(t)) for t in (tables.video_pages(spark, folder), tables.channel_pages(spark, folder))], work)
    untouched = spark.read.parquet(f"{work}/videos_fact/snapshot_date=2026-09-02").inputFiles()
    rows = {(r["run_date"].day, r["table_name"]): (r["rows_before"], r["rows_after"]) for r in upkeep.repair_late_dates(spark, folder, work).collect()}
    videos = {(1, t): (1, 2) for t in ("videos_fact", "videos_dim")} | {(3, t): (1, 1) for t in ("videos_fact", "videos_dim")}
    channels = {(5, t): (0, 1) for t in ("channels_fact", "channels_dim")}
    assert rows == {(d, t): (0, 0) for d in (1, 3, 5) for t in upkeep.TABLE_NAMES} | videos | channels
    assert spark.read.parquet(f"{work}/videos_fact/snapshot_date=2026-09-02").inputFiles() == untouched
    once = contents(spark, work)
    again = upkeep.repair_late_dates(spark, folder, work).collect()
    assert all(r["rows_before"] == r["rows_after"] for r in again) and contents(spark, work) == once


def test_dated_tables_have_the_same_rows_after_one_shuffle_of_videos(spark, small_tables, scratch):
    """Made-up pages with repeats, NULL ids and counts, an unreal stamp, and videos whose counts or titles differ within a run."""
    renamed = {"id": "a", "snippet": {"channelId": "c", "title": None}, "statistics": {"viewCount": "7"}}
    videos = [page("video_page_1", day, day, video("a"), video("b", None, None), video(None), renamed, {"id": "n"}) for day in (0, 0, 1, 2)]
    videos += [page("video_page_2", 1, 1, video("a", views="9")), dict(page("video_page_1", 3, 9, video("a")), path="h_20261301000000.json"), page("video_page_3", 4, 4)]
    channels = [page("channel", day, day, {"id": "c"}, {"id": None}) for day in (0, 0, 1)] + [dict(page("channel", 1, 1, {"id": "c"}), path="h.json")]
    folder = write_tables(spark, small_tables, scratch, video_pages=videos, channel_pages=channels)
    pages = tables.video_pages(spark, folder), tables.channel_pages(spark, folder)
    plain, dated = snapshot_tables(*pages), snapshot_tables(*pages, dated=True)
    for name, rows in plain.items():
        expected = [(*r, r["datetime"].date()) for r in rows.collect() if r["datetime"]]
        assert expected and bag(dated[name].collect()) == bag(expected), name
    for name in ("videos_fact", "videos_dim"):
        assert dated[name].select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_unregistered_channels_leave_all_tables(spark, small_tables, scratch):
    videos = [page("video_page_1", d, d, video("a"), video("x", "gone"), video("n", None)) for d in (0, 1)] + [page("video_page_1", 2, 2, video("x", "gone"))]
    channels = [page("channel", 0, 0, {"id": "c"}, {"id": "gone"}, {"id": "C "}), page("channel", 3, 3, {"id": "gone"})]
    names = [{"channel_name": "one", "channel_id": "c"}, {"channel_name": "two", "channel_id": "c"}]
    folder, work = write_tables(spark, small_tables, scratch, video_pages=videos, channel_pages=channels, channel_registry=names), f"{scratch}/warehouse"
    incremental.build_star(spark, folder, work)
    rows = Counter(map(tuple, upkeep.purge_unregistered_channels(spark, folder, work).collect()))
    assert rows == Counter([
        ("videos_fact", "c", 2, 2), ("videos_fact", "gone", 3, 0), ("videos_fact", None, 2, 2), ("videos_dim", "c", 1, 1), ("videos_dim", "gone", 1, 0),
        ("videos_dim", None, 1, 1), ("channels_fact", "c", 1, 1), ("channels_fact", "gone", 2, 0), ("channels_fact", "C ", 1, 0),
        ("channels_dim", "c", 1, 1), ("channels_dim", "gone", 1, 0), ("channels_dim", "C ", 1, 0),
    ])
    facts = spark.read.schema("video_id STRING, snapshot_date DATE").parquet(f"{work}/videos_fact")
    assert bag(facts.collect()) == bag([(v, date(2026, 9, d)) for v in "an" for d in (1, 2)])
    assert all(r["rows_before"] == r["rows_after"] for r in upkeep.purge_unregistered_channels(spark, folder, work).collect())
