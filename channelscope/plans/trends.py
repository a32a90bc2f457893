"""How channels, videos and subjects develop over time."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.operators import flatten, keyed, ranking
from channelscope.plans import metrics
from channelscope.plans.reports import LATEST_VIDEO_DIM_SQL
from channelscope.plans.star import star_tables, videos_dim_of
from channelscope.session import stage, use_utc
from channelscope.sources import landing, tables

TOPICS = "items ARRAY<STRUCT<id: STRING, topicDetails: STRUCT<topicCategories: ARRAY<STRING>>>>"


def _month(time: str):
    return F.trunc(F.to_date(time), "month").alias("month")


def upload_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos published per registered channel and ISO week; weeks begin on Monday."""
    use_utc(spark)
    videos = videos_dim_of(tables.video_pages(spark, tables_dir)).where("published_at IS NOT NULL")
    tracked = videos.join(tables.channel_registry(spark, tables_dir).select("channel_id"), "channel_id", "left_semi")
    week = F.trunc(F.to_date("published_at"), "week").alias("week_start")
    return tracked.groupBy("channel_id", week).agg(F.count("*").alias("videos_published"))


def view_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per hour since publication of each video at its latest snapshot."""
    s = star_tables(spark, tables_dir)
    latest = keyed.latest_video_stats(s.videos_fact).select("video_id", "datetime", "views_count")
    since = F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("datetime")) / 3.6e9
    rows = latest.join(s.videos_dim, "video_id", "left").withColumn("hours_since_published", since)
    hours = F.col("hours_since_published")
    return rows.select(
        "video_id", "channel_id", "title", "published_at", "datetime", "views_count", hours,
        F.when(hours > 0, F.col("views_count") / hours).alias("views_per_hour"),
    )


def subscriber_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's rank by subscribers among the channels of the same run; hidden counts have none."""
    facts = star_tables(spark, tables_dir).channels_fact.where("datetime IS NOT NULL")
    facts = facts.select("channel_id", "datetime", "subscriber_count")
    ranked = ranking.rank_within(facts, "datetime", "subscriber_count", out="subscriber_rank", nulls_high=False)
    rank = F.when(F.col("subscriber_count").isNotNull(), F.col("subscriber_rank")).alias("subscriber_rank")
    return ranked.select("channel_id", "datetime", "subscriber_count", rank)


def duration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and exact median of video durations per channel, unknown durations counted apart."""
    videos = metrics.extended_video_dim(spark, tables_dir)
    return videos.groupBy("channel_id").agg(
        F.count("video_duration").alias("n_with_duration"),
        F.count_if(F.col("video_duration").isNull()).alias("n_without_duration"),
        F.median("video_duration").alias("median_seconds"),
    )


def channel_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and month: audience at its end, gains since the snapshot before, and videos published."""
    s = star_tables(spark, tables_dir)
    last = F.max_by(F.struct("subscriber_count", "view_count"), "datetime").alias("last")
    months = s.channels_fact.where("datetime IS NOT NULL").groupBy("channel_id", _month("datetime")).agg(last)
    before = F.lag("last").over(Window.partitionBy("channel_id").orderBy("month"))
    published = s.videos_dim.groupBy("channel_id", _month("published_at")).agg(F.count("*").alias("n"))
    return (
        months.withColumn("before", before)
        .join(s.channels_dim.select("channel_id", "channel_title"), "channel_id", "left")
        .join(published, ["channel_id", "month"], "left")
        .select(
            "channel_id", "month", "channel_title", "last.subscriber_count", "last.view_count",
            (F.col("last.subscriber_count") - F.col("before.subscriber_count")).alias("subscribers_gained"),
            (F.col("last.view_count") - F.col("before.view_count")).alias("views_gained"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("videos_published"),
        )
    )


def _of_latest_items(items: DataFrame, values: str, out: str) -> DataFrame:
    """(video_id, ``out``, datetime): distinct elements of ``values`` on each video's items of its latest run."""
    latest = items.groupBy("video_id").agg(F.max("datetime").alias("latest"))
    found = items.select("video_id", "datetime", F.explode(values).alias(out)).where(F.col(out).isNotNull()).distinct()
    return found.join(latest, "video_id").where(F.col("datetime").eqNullSafe(F.col("latest"))).drop("latest")


def current_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(video_id, tag): the distinct tags of each video's latest run, in lower case without outer spaces."""
    use_utc(spark)
    pages = tables.video_pages(spark, tables_dir)
    fields = {"video_id": "id", "tags": "snippet.tags"}
    items = flatten.flatten_items(pages, fields, {"datetime": flatten.run_time(pages)}).where("video_id IS NOT NULL")
    items = items.withColumn("tags", F.transform("tags", lambda t: F.lower(F.trim(t))))
    return _of_latest_items(items, "tags", "tag").where("tag <> ''").select("video_id", "tag")


def tag_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos and latest views per tag, tags compared in lower case without outer spaces."""
    tags = current_tags(spark, tables_dir)
    stats = keyed.latest_video_stats(star_tables(spark, tables_dir).videos_fact).select("video_id", "views_count")
    return tags.join(stats, "video_id", "left").groupBy("tag").agg(
        F.count("*").alias("n_videos"), F.sum("views_count").alias("views_total")
    )


def frequent_tag_sets(
    spark: SparkSession, tables_dir: str, least_videos: int = 10, least_share: float = 0.01
) -> DataFrame:
    """Sets of two or more tags that at least ``least_videos`` and ``least_share`` of all tagged videos carry.

    Frequent sets are grown from a prefix tree of each video's frequent tags, dealt out by tag.
    Rare tags are dropped first and no candidate pairs are written out, so common tags cost no
    more than the sets they form. Counts are exact.
    """
    videos = stage(current_tags(spark, tables_dir).groupBy("video_id").agg(F.collect_set("tag").alias("tags")), "tagged_videos")
    n = videos.count()
    least = max(least_videos, math.ceil(least_share * n - 1e-9), 1)
    # The support is a share; half a video below the least count keeps rounding out of it.
    found = FPGrowth(itemsCol="tags", minSupport=min((least - 0.5) / max(n, 1), 1.0)).fit(videos).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("tags"), F.size("items").alias("n_tags"), F.col("freq").alias("n_videos")
    )


def audience_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views gained per channel and month, per channel, per month and overall.

    ``level`` tells a subtotal from the group of videos whose channel is unknown.
    """
    gains = metrics.view_gain_between_snapshots(spark, tables_dir).where("views_gain IS NOT NULL")
    videos = star_tables(spark, tables_dir).videos_dim.select("video_id", "channel_id")
    per_video = gains.groupBy("video_id", _month("datetime")).agg(F.sum("views_gain").alias("gain"))
    rows = per_video.join(videos, "video_id", "left")
    totals = rows.groupingSets([["channel_id", "month"], ["channel_id"], ["month"], []], "channel_id", "month").agg(
        F.grouping_id().alias("summed"), F.sum("gain").alias("views_gained"), F.count_distinct("video_id").alias("n_videos")
    )
    level = F.element_at(F.array(*map(F.lit, ["channel_month", "channel", "month", "total"])), F.col("summed").cast("int") + 1)
    return totals.select(level.alias("level"), "channel_id", "month", "views_gained", "n_videos")


def video_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current topic categories of each landed video, which the fixed page schema leaves out."""
    use_utc(spark)
    parsed = landing.parse_landing(tables.landing_files(spark, tables_dir)).where("reason IS NULL AND entity = 'video'")
    items = parsed.select("datetime", F.explode(F.from_json("body", TOPICS)["items"]).alias("item")).select(
        F.col("item.id").alias("video_id"), "datetime", F.col("item.topicDetails.topicCategories").alias("topics")
    )
    topics = _of_latest_items(items.where("video_id IS NOT NULL"), "topics", "topic_category")
    return topics.select("video_id", "topic_category", "datetime")


AUDIENCE_TOTALS_SQL = f"""
WITH rows AS (
  SELECT d.channel_id, CAST(date_trunc('month', g.datetime) AS DATE) AS month, g.video_id, g.views_gain
  FROM ({metrics.VIEW_GAIN_BETWEEN_SNAPSHOTS_SQL}) g LEFT JOIN ({LATEST_VIDEO_DIM_SQL}) d ON g.video_id = d.video_id
  WHERE g.views_gain IS NOT NULL
)
SELECT CASE grouping(channel_id, month) WHEN 0 THEN 'channel_month' WHEN 1 THEN 'channel' WHEN 2 THEN 'month' ELSE 'total' END AS level,
       channel_id, month, CAST(sum(views_gain) AS BIGINT) AS views_gained, count(DISTINCT video_id) AS n_videos
FROM rows GROUP BY GROUPING SETS ((channel_id, month), (channel_id), (month), ())
"""
