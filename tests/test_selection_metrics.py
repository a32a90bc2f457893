"""Selection of a fetch run and the metrics, on the test tables and on rows built here."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from channelscope.plans import metrics, monitoring, reports, selection


def test_pages_of_fifty(spark, tables_dir):
    pages = selection.page_newest_first(spark, tables_dir)
    rows = pages.collect()
    by_channel = {}
    for r in rows:
        by_channel.setdefault(r["channel_id"], []).append(r)
    for chan, items in by_channel.items():
        items.sort(key=lambda r: r["pos"])
        assert [r["pos"] for r in items] == list(range(1, len(items) + 1))
        expected = sorted(items, key=lambda r: (-r["published_at"].timestamp(), r["video_id"]))
        assert [r["video_id"] for r in items] == [r["video_id"] for r in expected]
        assert all(r["page"] == (r["pos"] - 1) // 50 + 1 for r in items)
    cutoff = datetime.datetime(2025, 12, 1, 6, 0)
    assert all(r["published_at"] >= cutoff for r in rows)


def test_batches_list_each_page(spark, tables_dir):
    pages = selection.page_newest_first(spark, tables_dir).collect()
    batches = selection.batch_video_ids(spark, tables_dir).collect()
    assert sum(r["n_videos"] for r in batches) == len(pages)
    for b in batches:
        ids = [r["video_id"] for r in sorted(pages, key=lambda r: r["pos"]) if r["channel_id"] == b["channel_id"] and r["page"] == b["page"]]
        assert b["video_ids"] == ",".join(ids)


def test_approx_distinct_is_exact_for_small_channels(spark, tables_dir):
    got = {r["channel_id"]: r["videos_estimate"] for r in metrics.approx_distinct_videos(spark, tables_dir).collect()}
    pages = spark.read.parquet(f"{tables_dir}/video_pages.parquet")
    items = pages.select(F.explode("items").alias("i")).select(F.col("i.snippet.channelId").alias("c"), F.col("i.id").alias("v"))
    exact = {r["c"]: r["n"] for r in items.where("c IS NOT NULL").groupBy("c").agg(F.countDistinct("v").alias("n")).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        if n <= 100:
            assert got[c] == n
        else:
            assert abs(got[c] - n) <= 0.05 * n


def test_median_rank_within_bound(spark, tables_dir):
    medians = metrics.approx_views_median(spark, tables_dir).collect()
    stats = reports.latest_video_stats(spark, tables_dir).where("views_count IS NOT NULL")
    dims = reports.latest_video_dim(spark, tables_dir).select("video_id", "channel_id")
    values = {}
    for r in stats.join(dims, "video_id", "left").collect():
        values.setdefault(r["channel_id"], []).append(r["views_count"])
    for m in medians:
        vals = sorted(values[m["channel_id"]])
        assert m["n_videos"] == len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == m["median_views"]]
        assert ranks and min(abs(r - len(vals) / 2) for r in ranks) <= max(1, 0.01 * len(vals))


def test_late_landings_are_late(spark, tables_dir):
    for r in monitoring.late_landings(spark, tables_dir).collect():
        assert r["delay_hours"] > 24
        assert (r["first_landed"] - r["stamp_time"]).total_seconds() / 3600 == r["delay_hours"]


def test_missing_runs_exclude_present_channels(spark, tables_dir):
    missing = monitoring.missing_channel_runs(spark, tables_dir).collect()
    pages = spark.read.parquet(f"{tables_dir}/channel_pages.parquet")
    present = {
        (datetime.datetime.strptime(r["path"][-19:-5], "%Y%m%d%H%M%S").date(), r["id"])
        for r in pages.select("path", F.explode("items.id").alias("id")).collect()
    }
    assert all((r["run_date"], r["channel_id"]) not in present for r in missing)
    run_dates = {datetime.datetime.strptime(r["path"][-19:-5], "%Y%m%d%H%M%S").date() for r in pages.select("path").collect()}
    registry = spark.read.parquet(f"{tables_dir}/channel_registry.parquet").collect()
    expected = {(d, g["channel_id"]) for d in run_dates for g in registry} - present
    assert {(r["run_date"], r["channel_id"]) for r in missing} == expected
