"""The star-schema reports and the steps they are made of.

Every job takes a Spark session and a tables folder (see
:mod:`channelscope.sources.tables`) and returns a lazy DataFrame. They read
the current star schema (keyed facts, latest-row dimensions), so a file landed
twice or a retried run does not change a report.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the same
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.operators import keyed, ranking, star
from channelscope.plans.star import Star, star_tables
from channelscope.plans.star_sql import star_sql
from channelscope.schemas import VIDEO_COUNTERS


# ---------------------------------------------------------------- star tables


def keyed_video_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video facts keyed on ``(video_id, datetime)``: repeats collapse to one row."""
    return star_tables(spark, tables_dir).videos_fact


def keyed_channel_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel facts keyed on ``(channel_id, datetime)``: repeats collapse to one row."""
    return star_tables(spark, tables_dir).channels_fact


def latest_video_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current video dimension: per video, the attributes of its latest snapshot."""
    return star_tables(spark, tables_dir).videos_dim


def latest_channel_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current channel dimension: per channel, branding title and description of its latest snapshot."""
    return star_tables(spark, tables_dir).channels_dim


def latest_video_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's counters at its most recent snapshot."""
    return keyed.latest_video_stats(star_tables(spark, tables_dir).videos_fact)


KEYED_VIDEO_FACT_SQL = star_sql("SELECT * FROM videos_fact")
KEYED_CHANNEL_FACT_SQL = star_sql("SELECT * FROM channels_fact")
LATEST_VIDEO_DIM_SQL = star_sql("SELECT * FROM videos_dim")
LATEST_CHANNEL_DIM_SQL = star_sql("SELECT * FROM channels_dim")
LATEST_VIDEO_STATS_SQL = star_sql("SELECT * FROM video_stats")


# ---------------------------------------------------------------- joins


def join_video_fact_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every video snapshot with its video attributes (NULL for unknown videos)."""
    s = star_tables(spark, tables_dir)
    return star.join_video_fact_dim(s.videos_fact, s.videos_dim)


def join_video_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enriched video snapshot with its channel title (NULL when unknown)."""
    s = star_tables(spark, tables_dir)
    return star.join_video_channel(star.join_video_fact_dim(s.videos_fact, s.videos_dim), s.channels_dim)


def join_channel_dim_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known channel with each of its snapshots; channels without any keep one row."""
    s = star_tables(spark, tables_dir)
    return star.join_channel_dim_fact(s.channels_dim, s.channels_fact)


JOIN_VIDEO_FACT_DIM_SQL = star_sql("SELECT * FROM enriched")
JOIN_VIDEO_CHANNEL_SQL = star_sql(
    "SELECT e.*, c.channel_title FROM enriched e LEFT JOIN channels_dim c ON e.channel_id = c.channel_id"
)
JOIN_CHANNEL_DIM_FACT_SQL = star_sql(
    "SELECT d.channel_id, d.channel_title, f.view_count, f.subscriber_count, f.video_count, f.datetime "
    "FROM channels_dim d LEFT JOIN channels_fact f ON d.channel_id = f.channel_id"
)


# ---------------------------------------------------------------- ranking


def rank_videos_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video snapshots ranked by views within their channel, across all snapshots.

    NULL views rank above every number; all NULL-channel rows form one group;
    ties share a rank and leave a gap. Large channels are split by value range.
    """
    s = star_tables(spark, tables_dir)
    enriched = star.join_video_fact_dim(s.videos_fact, s.videos_dim)
    ranked = ranking.rank_within(enriched, "channel_id", "views_count")
    return ranked.select("video_id", "datetime", "channel_id", "views_count", "ranking")


def ranked_videos_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched video snapshots with their rank by views within the channel."""
    s = star_tables(spark, tables_dir)
    enriched = star.join_video_fact_dim(s.videos_fact, s.videos_dim)
    ranked = ranking.rank_within(enriched, "channel_id", "views_count")
    return ranked.select(
        "channel_id", "title", "published_at", *VIDEO_COUNTERS,
        F.col("datetime").alias("at_date_time"), "ranking",
    )


def top_per_channel(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """Each channel's video snapshots ranked at most ``k`` by views, ties kept."""
    s = star_tables(spark, tables_dir)
    enriched = star.join_video_fact_dim(s.videos_fact, s.videos_dim)
    top = ranking.top_within(enriched, "channel_id", "views_count", k=k)
    return top.select("video_id", "datetime", "channel_id", "views_count", "ranking")


def top_viewed_report(videos_fact: DataFrame, videos_dim: DataFrame, channels_dim: DataFrame) -> DataFrame:
    """The most-viewed report over any keyed facts and latest-row dimensions."""
    enriched = star.join_video_fact_dim(videos_fact, videos_dim)
    top = ranking.top_within(enriched, "channel_id", "views_count", k=1)
    titled = top.join(channels_dim.select("channel_id", "channel_title"), "channel_id", "left")
    return titled.select(
        F.col("title").alias("video_title"), "published_at", "views_count", "channel_title"
    )


def top_viewed_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, the most-viewed video snapshots across all snapshots.

    NULL views count as highest, ties are all kept, and facts of unknown videos
    form one group of their own. A video whose top count holds over several
    snapshots appears once per snapshot.
    """
    s = star_tables(spark, tables_dir)
    return top_viewed_report(s.videos_fact, s.videos_dim, s.channels_dim)


_RANKED_SQL = (
    "ranked AS (SELECT e.*, rank() OVER (PARTITION BY e.channel_id "
    "ORDER BY e.views_count DESC NULLS FIRST) AS ranking FROM enriched e)"
)
RANK_VIDEOS_BY_VIEWS_SQL = star_sql(
    f", {_RANKED_SQL} SELECT video_id, datetime, channel_id, views_count, ranking FROM ranked"
)
RANKED_VIDEOS_VIEW_SQL = star_sql(
    f", {_RANKED_SQL} SELECT channel_id, title, published_at, views_count, likes_count, comments_count, "
    "favourite_count, datetime AS at_date_time, ranking FROM ranked"
)
TOP_PER_CHANNEL_SQL = star_sql(
    f", {_RANKED_SQL} SELECT video_id, datetime, channel_id, views_count, ranking FROM ranked WHERE ranking <= 1"
)
TOP_VIEWED_VIDEOS_SQL = star_sql(
    f", {_RANKED_SQL} SELECT r.title AS video_title, r.published_at, r.views_count, c.channel_title "
    "FROM ranked r LEFT JOIN channels_dim c ON r.channel_id = c.channel_id WHERE r.ranking = 1"
)


# ---------------------------------------------------------------- trends and history


def _trend(s: Star) -> DataFrame:
    enriched = star.join_video_channel(star.join_video_fact_dim(s.videos_fact, s.videos_dim), s.channels_dim)
    return enriched.select(
        F.col("title").alias("video_title"), "published_at", *VIDEO_COUNTERS, "channel_title",
        "video_id", "datetime",
    )


def video_trend_report(s: Star) -> DataFrame:
    """The video trend over any star schema, see :func:`channel_video_trend`."""
    trend = _trend(s).orderBy(F.col("channel_title").asc_nulls_last(), "video_id", "datetime")
    return trend.select("video_title", "published_at", *VIDEO_COUNTERS, "channel_title")


def history_report(s: Star, counter: str) -> DataFrame:
    """One counter of each known channel at each snapshot, over any star schema."""
    return star.join_channel_dim_fact(s.channels_dim, s.channels_fact).select("channel_title", counter, "datetime")


def channel_video_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every video snapshot with its counters and channel title, sorted by channel title.

    No year filter and no time buckets. NULL titles sort last. Video id and
    run time follow as tie-breakers: they let the range partitioning of the
    sort split one very large channel over many tasks.
    """
    return video_trend_report(star_tables(spark, tables_dir))


def sort_by_channel_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched video snapshots in ascending channel title order, NULL titles last."""
    return join_video_channel(spark, tables_dir).orderBy(
        F.col("channel_title").asc_nulls_last(), "video_id", "datetime"
    )


def views_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data behind the per-channel views-over-time chart (a bag, no sort)."""
    return _trend(star_tables(spark, tables_dir)).select("channel_title", "published_at", "views_count")


def subscriber_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber count of each known channel at each snapshot (stored values)."""
    return history_report(star_tables(spark, tables_dir), "subscriber_count")


def video_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video count of each known channel at each snapshot (stored values)."""
    return history_report(star_tables(spark, tables_dir), "video_count")


_TREND_SQL = (
    "SELECT e.title AS video_title, e.published_at, e.views_count, e.likes_count, e.comments_count, "
    "e.favourite_count, c.channel_title FROM enriched e LEFT JOIN channels_dim c ON e.channel_id = c.channel_id"
)
CHANNEL_VIDEO_TREND_SQL = star_sql(_TREND_SQL + " ORDER BY c.channel_title ASC NULLS LAST")
SORT_BY_CHANNEL_TITLE_SQL = star_sql(
    "SELECT e.*, c.channel_title FROM enriched e LEFT JOIN channels_dim c ON e.channel_id = c.channel_id "
    "ORDER BY c.channel_title ASC NULLS LAST"
)
VIEWS_OVER_TIME_SQL = star_sql(
    "SELECT c.channel_title, e.published_at, e.views_count "
    "FROM enriched e LEFT JOIN channels_dim c ON e.channel_id = c.channel_id"
)
SUBSCRIBER_HISTORY_SQL = star_sql(
    "SELECT d.channel_title, f.subscriber_count, f.datetime "
    "FROM channels_dim d LEFT JOIN channels_fact f ON d.channel_id = f.channel_id"
)
VIDEO_COUNT_HISTORY_SQL = star_sql(
    "SELECT d.channel_title, f.video_count, f.datetime "
    "FROM channels_dim d LEFT JOIN channels_fact f ON d.channel_id = f.channel_id"
)
