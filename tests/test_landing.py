"""Routing, checks and parsing of landed files.

All bodies and names below are made up for the test, including the
deliberately broken ones.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from channelscope.sources import landing

LANDED = datetime.datetime(2026, 12, 1, 6, 30)
GOOD_VIDEO = (
    '{"kind": "vp#videoListResponse", "pageInfo": {"totalResults": 2, "resultsPerPage": 50}, '
    '"items": [{"kind": "vp#video", "id": "aaaaaaaaaaa", "topicDetails": {"x": [1]}, '
    '"snippet": {"publishedAt": "2026-11-24T17:47:16Z", "channelId": "UCx", "title": "\\u65b0\\u95fb"}, '
    '"statistics": {"viewCount": "10", "likeCount": 3}}, {"id": "bbbbbbbbbbb"}]}'
)
PRETTY_CHANNEL = '{\n  "kind": "vp#channelListResponse",\n  "items": [\n    {"id": "UCx", "snippet": {"customUrl": "@hub"}}\n  ]\n}\n'

RECORDS = [
    ("RawData/hub_video_page_1_20261201061247.json", GOOD_VIDEO),
    ("RawData/hub_channel_20261201061247.json", PRETTY_CHANNEL),
    ("RawData/hub_video_page_2_20261201061247.json", GOOD_VIDEO[:120]),
    ("RawData/hub_video_page_3_20261201061247.json", ""),
    ("RawData/hub_video_page_4_20261201061247.json", "  \n "),
    ("RawData/hub_video_page_5_20261201061247.json", '{"items": []}{"items": []}'),
    ("RawData/hub_video_page_6_20261201061247.json", "[1, 2]"),
    ("RawData/hub_video_page_7_20261301060000.json", GOOD_VIDEO),
    ("RawData/.DS_Store", "\x00\x05\x16\x07Bud1"),
    ("RawData/README.txt", "landing folder\n"),
    ("backfill_20261203061247/hub_channel_20261201061247.json", '{"items": []}'),
    ("RawData/hub_channel_20261202061247.json", '{"kind": "x"}'),
]


def records(spark):
    return spark.createDataFrame([(p, LANDED, b) for p, b in RECORDS], "path STRING, landed_at TIMESTAMP, body STRING")


def test_quarantine_reasons(spark):
    got = dict(landing.quarantined(landing.parse_landing(records(spark))).select("path", "reason").collect())
    assert got == {
        "RawData/hub_video_page_2_20261201061247.json": "invalid_json",
        "RawData/hub_video_page_3_20261201061247.json": "empty",
        "RawData/hub_video_page_4_20261201061247.json": "empty",
        "RawData/hub_video_page_5_20261201061247.json": "invalid_json",
        "RawData/hub_video_page_6_20261201061247.json": "invalid_json",
        "RawData/hub_video_page_7_20261301060000.json": "bad_stamp",
        "RawData/.DS_Store": "unrouted",
        "RawData/README.txt": "unrouted",
    }


def test_counted_pages_parse_with_fixed_schema(spark):
    parsed = landing.parse_landing(records(spark))
    videos = landing.counted_pages(parsed, "video").collect()
    assert [r["path"] for r in videos] == ["RawData/hub_video_page_1_20261201061247.json"]
    items = videos[0]["items"]
    assert [i["id"] for i in items] == ["aaaaaaaaaaa", "bbbbbbbbbbb"]
    assert items[0]["snippet"]["title"] == "新闻"
    assert items[0]["statistics"]["likeCount"] == "3"
    assert items[1]["statistics"] is None
    assert videos[0]["datetime"] == datetime.datetime(2026, 12, 1, 6, 12, 47)
    channels = landing.counted_pages(parsed, "channel").orderBy("path").collect()
    assert len(channels) == 3
    by_path = {r["path"]: r["items"] for r in channels}
    assert by_path["backfill_20261203061247/hub_channel_20261201061247.json"] == []
    assert [i["snippet"]["customUrl"] for i in by_path["RawData/hub_channel_20261201061247.json"]] == ["@hub"]


def test_inspect_pages_reports_corrupt_files(spark):
    video = {r["path"]: (r["is_corrupt"], r["item_count"]) for r in landing.inspect_pages(records(spark), "video").collect()}
    assert video["RawData/hub_video_page_1_20261201061247.json"] == (False, 2)
    assert video["RawData/hub_video_page_2_20261201061247.json"] == (True, None)
    assert video["RawData/hub_video_page_3_20261201061247.json"] == (True, None)
    assert video["RawData/hub_video_page_7_20261301060000.json"] == (False, 2)
    assert len(video) == 7
    channel = {r["path"]: (r["is_corrupt"], r["item_count"]) for r in landing.inspect_pages(records(spark), "channel").collect()}
    assert channel["RawData/hub_channel_20261202061247.json"] == (False, 0)
    assert channel["RawData/hub_channel_20261201061247.json"] == (False, 1)


def test_every_record_routed_or_unrouted(spark):
    routed = landing.route(records(spark)).where(F.col("entity").isNotNull()).count()
    assert routed == len(RECORDS) - 2
