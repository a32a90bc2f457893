"""Metrics on the current star schema: engagement, growth, gains, titles, top lists and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.functions.durations import duration_seconds
from channelscope.operators import flatten, keyed, ranking
from channelscope.plans.star import star_tables
from channelscope.plans.star_sql import star_sql
from channelscope.session import use_utc
from channelscope.sources import tables

# Sketch sizes: log2 of the HLL register count, and the percentile accuracy.
DISTINCT_SKETCH_LG_K = 14
MEDIAN_ACCURACY = 10000


def _rate(numerator: str, denominator: str) -> F.Column:
    num, den = F.col(numerator), F.col(denominator)
    return F.when(num.isNotNull() & den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))


def engagement_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video at its latest snapshot: likes and comments per view."""
    stats = keyed.latest_video_stats(star_tables(spark, tables_dir).videos_fact)
    return stats.select(
        "video_id", "datetime", "views_count",
        _rate("likes_count", "views_count").alias("like_rate"),
        _rate("comments_count", "views_count").alias("comment_rate"),
    )


def view_gain_between_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views gained by each video between consecutive snapshots.

    The window is per video, so no group is larger than its number of runs.
    """
    facts = star_tables(spark, tables_dir).videos_fact.where(F.col("datetime").isNotNull())
    w = Window.partitionBy("video_id").orderBy("datetime")
    with_prev = facts.select(
        "video_id", "datetime", "views_count",
        F.lag("datetime").over(w).alias("prev_datetime"),
        F.lag("views_count").over(w).alias("prev_views"),
    ).where(F.col("prev_datetime").isNotNull())
    micros = F.expr("timestampdiff(MICROSECOND, prev_datetime, datetime)")
    return with_prev.select(
        "video_id", "datetime", "prev_datetime",
        (F.col("views_count") - F.col("prev_views")).alias("views_gain"),
        (micros / F.lit(3_600_000_000.0)).alias("hours_between"),
    )


def channel_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber change of each channel from its first to its last snapshot."""
    facts = star_tables(spark, tables_dir).channels_fact
    grown = facts.groupBy("channel_id").agg(
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.min_by("subscriber_count", "datetime").alias("first_subscribers"),
        F.max_by("subscriber_count", "datetime").alias("last_subscribers"),
    )
    return grown.withColumn("subscriber_change", F.col("last_subscribers") - F.col("first_subscribers"))


def title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's branding titles, with when each was first and last seen."""
    use_utc(spark)
    items = flatten.channel_items(tables.channel_pages(spark, tables_dir))
    return (
        items.where(F.col("channel_id").isNotNull() & F.col("channel_title").isNotNull())
        .groupBy("channel_id", F.col("channel_title").alias("title"))
        .agg(
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
            F.countDistinct("datetime").alias("snapshots"),
        )
    )


def top_videos_overall(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most-viewed videos by latest view count, ties kept, with titles."""
    s = star_tables(spark, tables_dir)
    top = ranking.top_overall(keyed.latest_video_stats(s.videos_fact), "views_count", k)
    return (
        top.join(s.videos_dim.select("video_id", "title", "channel_id"), "video_id", "left")
        .join(s.channels_dim.select("channel_id", "channel_title"), "channel_id", "left")
        .select("video_id", "title", "channel_title", "views_count", "ranking")
    )


def channel_latest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: latest subscriber and video counts, videos seen and their summed latest views."""
    s = star_tables(spark, tables_dir)
    latest = keyed.greatest_per_key(s.channels_fact, ["channel_id"], ["datetime", "subscriber_count", "video_count"])
    stats = keyed.latest_video_stats(s.videos_fact).select("video_id", "views_count")
    per_channel = (
        s.videos_dim.select("video_id", "channel_id")
        .join(stats, "video_id", "left")
        .groupBy("channel_id")
        .agg(F.count("*").alias("videos_seen"), F.sum("views_count").alias("latest_views_total"))
    )
    return (
        s.channels_dim.join(latest.select("channel_id", "subscriber_count", "video_count"), "channel_id", "left")
        .join(per_channel, "channel_id", "left")
        .select(
            "channel_id", "channel_title", "subscriber_count", "video_count",
            F.coalesce(F.col("videos_seen"), F.lit(0)).alias("videos_seen"), "latest_views_total",
        )
    )


def approx_distinct_videos(spark: SparkSession, tables_dir: str, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Estimated number of distinct videos listed per channel.

    A mergeable HLL sketch per channel, combined map-side, so the largest
    channel costs one small sketch per task. The sketch keeps an exact list
    while a channel has few videos, so small counts are exact.
    """
    use_utc(spark)
    pages = tables.video_pages(spark, tables_dir)
    items = flatten.flatten_items(pages, {"video_id": "id", "channel_id": "snippet.channelId"}, [])
    return (
        items.where(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("video_id", lg_k)).alias("videos_estimate"))
    )


def approx_views_median(spark: SparkSession, tables_dir: str, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Estimated median latest view count per channel, with the exact number of videos."""
    s = star_tables(spark, tables_dir)
    stats = keyed.latest_video_stats(s.videos_fact).where(F.col("views_count").isNotNull())
    joined = stats.select("video_id", "views_count").join(s.videos_dim.select("video_id", "channel_id"), "video_id", "left")
    return joined.groupBy("channel_id").agg(
        F.count("*").alias("n_videos"),
        F.percentile_approx("views_count", 0.5, accuracy).alias("median_views"),
    )


def extended_video_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current video dimension plus description and duration in seconds."""
    use_utc(spark)
    pages = tables.video_pages(spark, tables_dir)
    fields = dict(flatten.VIDEO_DIM_FIELDS, video_description="snippet.description", duration="contentDetails.duration")
    items = flatten.flatten_items(pages, fields, {"datetime": flatten.run_time(pages)})
    order = ["datetime", "title", "channel_id", "published_at", "video_description", "duration"]
    latest = keyed.greatest_per_key(items, ["video_id"], order)
    return latest.select(
        "video_id", "channel_id", "published_at", "title", "video_description",
        duration_seconds(F.col("duration")).alias("video_duration"),
    )


def stamped_channel_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel dimension rows stamped with the run time they were extracted at."""
    use_utc(spark)
    return keyed.stamped_channel_dim(flatten.channel_items(tables.channel_pages(spark, tables_dir)))


ENGAGEMENT_RATES_SQL = star_sql(
    "SELECT video_id, datetime, views_count, "
    "CASE WHEN views_count <> 0 THEN likes_count::DOUBLE / views_count END AS like_rate, "
    "CASE WHEN views_count <> 0 THEN comments_count::DOUBLE / views_count END AS comment_rate FROM video_stats"
)
VIEW_GAIN_BETWEEN_SNAPSHOTS_SQL = star_sql(
    "SELECT video_id, datetime, prev_datetime, views_count - prev_views AS views_gain, "
    "epoch_us(datetime - prev_datetime) / 3600000000.0 AS hours_between FROM ("
    "SELECT video_id, datetime, views_count, lag(datetime) OVER w AS prev_datetime, lag(views_count) OVER w AS prev_views "
    "FROM videos_fact WHERE datetime IS NOT NULL WINDOW w AS (PARTITION BY video_id ORDER BY datetime)) "
    "WHERE prev_datetime IS NOT NULL"
)
CHANNEL_GROWTH_SQL = star_sql(
    "SELECT channel_id, min(datetime) AS first_datetime, max(datetime) AS last_datetime, "
    "arg_min(subscriber_count, datetime) AS first_subscribers, arg_max(subscriber_count, datetime) AS last_subscribers, "
    "arg_max(subscriber_count, datetime) - arg_min(subscriber_count, datetime) AS subscriber_change "
    "FROM channels_fact GROUP BY channel_id"
)
TITLE_HISTORY_SQL = star_sql(
    "SELECT channel_id, channel_title AS title, min(datetime) AS first_seen, max(datetime) AS last_seen, "
    "count(DISTINCT datetime) AS snapshots FROM cd_items "
    "WHERE channel_id IS NOT NULL AND channel_title IS NOT NULL GROUP BY channel_id, channel_title"
)
TOP_VIDEOS_OVERALL_SQL = star_sql(
    "SELECT s.video_id, d.title, c.channel_title, s.views_count, s.ranking FROM ("
    "SELECT video_id, views_count, rank() OVER (ORDER BY views_count DESC) AS ranking FROM video_stats "
    "WHERE views_count IS NOT NULL) s LEFT JOIN videos_dim d ON s.video_id = d.video_id "
    "LEFT JOIN channels_dim c ON d.channel_id = c.channel_id WHERE s.ranking <= 100"
)
CHANNEL_LATEST_SUMMARY_SQL = star_sql(
    ", latest AS (SELECT channel_id, arg_max(subscriber_count, datetime) AS subscriber_count, "
    "arg_max(video_count, datetime) AS video_count FROM channels_fact GROUP BY channel_id), "
    "seen AS (SELECT d.channel_id, count(*) AS videos_seen, sum(s.views_count) AS latest_views_total "
    "FROM videos_dim d LEFT JOIN video_stats s ON d.video_id = s.video_id GROUP BY d.channel_id) "
    "SELECT c.channel_id, c.channel_title, l.subscriber_count, l.video_count, coalesce(n.videos_seen, 0) AS videos_seen, "
    "n.latest_views_total FROM channels_dim c LEFT JOIN latest l ON c.channel_id = l.channel_id "
    "LEFT JOIN seen n ON c.channel_id = n.channel_id"
)
STAMPED_CHANNEL_DIM_SQL = star_sql(
    "SELECT DISTINCT channel_id, channel_title, channel_description, datetime AS extracted_datetime "
    "FROM cd_items WHERE channel_id IS NOT NULL"
)
