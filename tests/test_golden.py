"""A hand-built star schema with ties, NULL counters, orphans and unknown channels.

Pages are made up for the test: one snapshot, each video's title equals its id.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from channelscope.operators import flatten, keyed, ranking, star
from channelscope.plans.reports import top_viewed_report
from channelscope.plans.star import star_of

STAMP = "20240901060000"
VIDEO_PAGE = "items ARRAY<STRUCT<kind: STRING, id: STRING, snippet: STRUCT<publishedAt: TIMESTAMP, channelId: STRING, title: STRING>, statistics: STRUCT<viewCount: STRING, likeCount: STRING, favoriteCount: STRING, commentCount: STRING>>>"
CHANNEL_PAGE = "items ARRAY<STRUCT<id: STRING, statistics: STRUCT<viewCount: STRING, subscriberCount: STRING, hiddenSubscriberCount: BOOLEAN, videoCount: STRING>, brandingSettings: STRUCT<channel: STRUCT<title: STRING, description: STRING>>>>"


def video(vid, channel, views):
    snippet = None if channel == "" else {"publishedAt": None, "channelId": channel, "title": vid}
    stats = {"viewCount": views, "likeCount": None, "favoriteCount": "0", "commentCount": None}
    return {"kind": "vp#video", "id": vid, "snippet": snippet, "statistics": stats}


def pages(spark):
    items = [video("a1", "A", "100"), video("a2", "A", "100"), video("a3", "A", "5"), video("b1", "B", "50"),
             video("b2", "B", None), video("z1", "Z", "9"), video("x1", "", "70")]
    v = spark.createDataFrame([(f"RawData/g_video_page_1_{STAMP}.json", items)], f"path STRING, {VIDEO_PAGE}")

    def channel(cid, title, subs, videos):
        stats = None if subs is None else {"viewCount": "1", "subscriberCount": subs, "hiddenSubscriberCount": False, "videoCount": videos}
        return {"id": cid, "statistics": stats, "brandingSettings": {"channel": {"title": title, "description": None}}}

    c = spark.createDataFrame(
        [(f"RawData/g_channel_{STAMP}.json", [channel("A", "Alpha", "10", "3"), channel("B", "Beta", "20", "2")]),
         (f"RawData/h_channel_{STAMP}.json", [channel("C", "Gamma", None, None)])],
        f"path STRING, {CHANNEL_PAGE}",
    )
    return v, c


def golden_star(spark):
    v, c = pages(spark)
    s = star_of(v, c)
    # x1 is a fact without a video record; c1 a video without a fact; C has no fact rows.
    videos_fact = s.videos_fact.where(F.col("video_id") != "c1")
    videos_dim = s.videos_dim.where(F.col("video_id") != "x1").unionByName(
        spark.createDataFrame([("c1", "C", None, "c1")], "video_id STRING, channel_id STRING, published_at TIMESTAMP_NTZ, title STRING"))
    channels_fact = s.channels_fact.where(F.col("channel_id") != "C")
    return videos_fact, videos_dim, channels_fact, s.channels_dim


def test_top_viewed_ties_nulls_and_orphans(spark):
    vf, vd, _, cd = golden_star(spark)
    got = Counter((r["video_title"], r["views_count"], r["channel_title"]) for r in top_viewed_report(vf, vd, cd).collect())
    assert got == Counter([("a1", 100, "Alpha"), ("a2", 100, "Alpha"), ("b2", None, "Beta"), ("z1", 9, None), (None, 70, None)])


def test_nulls_low_variant_picks_the_number(spark):
    vf, vd, _, _ = golden_star(spark)
    top = ranking.top_within(star.join_video_fact_dim(vf, vd), "channel_id", "views_count", nulls_high=False)
    assert "b1" in {r["video_id"] for r in top.where(F.col("channel_id") == "B").collect()}


def test_rank_three_not_two(spark):
    vf, vd, _, _ = golden_star(spark)
    ranked = ranking.position_within(star.join_video_fact_dim(vf, vd), "channel_id", "views_count")
    got = {r["video_id"]: r["ranking"] for r in ranked.collect()}
    assert got["a3"] == 3 and got["a1"] == got["a2"] == 1 and got["b2"] == 1 and got["b1"] == 2


def test_trend_and_history(spark):
    vf, vd, cf, cd = golden_star(spark)
    trend = star.join_video_channel(star.join_video_fact_dim(vf, vd), cd)
    titles = sorted((r["channel_title"] or "~") for r in trend.collect())
    assert titles == ["Alpha"] * 3 + ["Beta"] * 2 + ["~"] * 2
    history = {(r["channel_title"], r["subscriber_count"], r["video_count"]) for r in star.join_channel_dim_fact(cd, cf).collect()}
    assert history == {("Alpha", 10, 3), ("Beta", 20, 2), ("Gamma", None, None)}


def test_repeated_pages_collapse_in_keyed_tables(spark):
    v, c = pages(spark)
    doubled = v.unionByName(v)
    assert flatten.build_video_fact(doubled).count() == 2 * flatten.build_video_fact(v).count()
    assert keyed.keyed_video_fact(flatten.build_video_fact(doubled)).count() == 7
    assert keyed.latest_video_dim(flatten.video_items(doubled)).count() == 7


def test_empty_and_null_items_give_no_rows(spark):
    df = spark.createDataFrame([("RawData/e_video_page_1_20240901060000.json", []), ("RawData/e_video_page_2_20240901060000.json", None)],
                               f"path STRING, {VIDEO_PAGE}")
    assert flatten.build_video_fact(df).count() == 0
    assert flatten.project_video_fact(df).where(F.col("video_id").isNull()).count() == 1
