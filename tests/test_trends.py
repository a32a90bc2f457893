"""Trends over hand-written tables: small enough to work out by eye."""

from __future__ import annotations

import datetime
import json

import pytest

from channelscope.plans import trends
from channelscope.schemas import CHANNEL_PAGE, VIDEO_PAGE

ROUTED = "path STRING, landed_at TIMESTAMP"


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Made-up pages: two videos of one channel over two runs, and two channels over three."""
    folder = str(tmp_path_factory.mktemp("tables"))

    def video(i, published, views, tags, duration):
        return {"id": i, "kind": "vp#video", "snippet": {"channelId": "A", "title": i, "publishedAt": published, "tags": tags},
                "statistics": {"viewCount": views}, "contentDetails": {"duration": duration},
                "topicDetails": {"topicCategories": tags}}

    def channel(i, subscribers, views):
        return {"id": i, "statistics": {"subscriberCount": subscribers, "viewCount": views}, "brandingSettings": {"channel": {"title": i}}}

    files = {
        "a_video_page_1_20261101000000.json": [video("v1", "2026-10-31T00:00:00Z", "10", ["Old"], "PT10S")],
        "a_video_page_1_20261102000000.json": [
            video("v1", "2026-10-31T00:00:00Z", "480", [" Sun", "sun", ""], "PT10S"), video("v2", "2026-11-01T12:00:00Z", "12", ["SUN", None], None)],
        "a_channel_20261001000000.json": [channel("A", "5", "50"), channel("B", "9", "90")],
        "a_channel_20261102000000.json": [channel("A", "8", "70"), channel("B", "8", None), channel("C", None, "1")],
    }
    bodies = [(f"RawData/{p}", json.dumps({"items": items})) for p, items in files.items()]
    frame = spark.createDataFrame(bodies, "path STRING, body STRING")
    frame.selectExpr("path", "current_timestamp() AS landed_at", "body").write.parquet(f"{folder}/landing_files.parquet")
    for entity, schema in (("video", VIDEO_PAGE), ("channel", CHANNEL_PAGE)):
        pages = frame.where(f"path LIKE '%_{entity}_%'").selectExpr("path", "current_timestamp() AS landed_at", f"from_json(body, '{schema}') AS page")
        pages.select("path", "landed_at", "page.*").write.parquet(f"{folder}/{entity}_pages.parquet")
    spark.createDataFrame([("a", "A"), ("b", "A")], "channel_name STRING, channel_id STRING").write.parquet(f"{folder}/channel_registry.parquet")
    return folder


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_trends(spark, made_up):
    day, time = datetime.date, datetime.datetime
    assert rows(trends.upload_cadence(spark, made_up)) == {("A", day(2026, 10, 26), 2)}
    assert {(r["video_id"], r["hours_since_published"], r["views_per_hour"]) for r in trends.view_velocity(spark, made_up).collect()} == {
        ("v1", 48.0, 10.0), ("v2", 12.0, 1.0)}
    assert rows(trends.subscriber_rank_history(spark, made_up)) == {
        ("B", time(2026, 10, 1), 9, 1), ("A", time(2026, 10, 1), 5, 2),
        ("A", time(2026, 11, 2), 8, 1), ("B", time(2026, 11, 2), 8, 1), ("C", time(2026, 11, 2), None, None)}
    assert rows(trends.duration_profile(spark, made_up)) == {("A", 1, 1, 10.0)}
    assert rows(trends.channel_monthly_report(spark, made_up)) == {
        ("A", day(2026, 10, 1), "A", 5, 50, None, None, 1), ("A", day(2026, 11, 1), "A", 8, 70, 3, 20, 1),
        ("B", day(2026, 10, 1), "B", 9, 90, None, None, 0), ("B", day(2026, 11, 1), "B", 8, None, -1, None, 0),
        ("C", day(2026, 11, 1), "C", None, 1, None, None, 0)}
    assert rows(trends.tag_performance(spark, made_up)) == {("sun", 2, 492)}
    assert rows(trends.video_topics(spark, made_up)) == {
        ("v1", t, time(2026, 11, 2)) for t in (" Sun", "sun", "")} | {("v2", "SUN", time(2026, 11, 2))}
