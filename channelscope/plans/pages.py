"""Jobs over the archived page tables: projections, flattening, casting and stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.functions.counters import cast_by_keyword as cast_columns
from channelscope.functions.names import channel_handle as handle_of
from channelscope.functions.names import raw_object_name as object_name_of
from channelscope.functions.stamps import date_prefix, format_stamp, run_stamp, stamp_time_strict
from channelscope.functions.stamps import lookback_cutoff as cutoff_of
from channelscope.operators import flatten
from channelscope.plans.star_sql import star_sql
from channelscope.session import use_utc
from channelscope.sources import tables


def _video_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.video_pages(spark, tables_dir)


def _channel_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.channel_pages(spark, tables_dir)


def project_video_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video page: arrays of video id, channel id, publish time, title and tags."""
    return flatten.project_video_dim(_video_pages(spark, tables_dir))


def project_video_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video page: arrays of video id and the four counters as text."""
    return flatten.project_video_fact(_video_pages(spark, tables_dir))


def project_channel_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel page: arrays of channel id, three counters as text and branding title."""
    return flatten.project_channel_fact(_channel_pages(spark, tables_dir))


def project_channel_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel page: arrays of channel id and branding title, description, keywords."""
    return flatten.project_channel_dim(_channel_pages(spark, tables_dir))


def flatten_video_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed video: id, channel, publish time and title (a bag)."""
    return flatten.flatten_video_dim(_video_pages(spark, tables_dir))


def flatten_video_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed video with its four counters still as text (a bag)."""
    return flatten.flatten_video_fact(_video_pages(spark, tables_dir))


def flatten_channel_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per channel item with three counters as text and branding title (a bag)."""
    return flatten.flatten_channel_fact(_channel_pages(spark, tables_dir))


def flatten_channel_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per channel item: id, branding title and description (a bag)."""
    return flatten.flatten_channel_dim(_channel_pages(spark, tables_dir))


def build_video_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video fact rows: counters as BIGINT and the run time from the file name (a bag)."""
    return flatten.build_video_fact(_video_pages(spark, tables_dir))


def build_channel_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel fact rows: counters as BIGINT and the run time from the file name (a bag)."""
    return flatten.build_channel_fact(_channel_pages(spark, tables_dir))


def cast_by_keyword(
    spark: SparkSession, tables_dir: str, keyword: str = "count", type_name: str = "bigint"
) -> DataFrame:
    """Flattened video counters with every column named like ``keyword`` converted."""
    return cast_columns(flatten.flatten_video_fact(_video_pages(spark, tables_dir)), keyword, type_name)


def stamp_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video page row with its run time; an impossible stamp fails the job."""
    return _video_pages(spark, tables_dir).select(
        "path", stamp_time_strict(run_stamp(F.col("path"))).alias("datetime")
    )


def _run_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _video_pages(spark, tables_dir)
    return pages.select(flatten.run_time(pages).alias("datetime")).distinct()


def format_run_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run time as a file-name stamp and as a dated folder prefix."""
    return _run_times(spark, tables_dir).select(
        "datetime", format_stamp(F.col("datetime")).alias("stamp"), date_prefix(F.col("datetime")).alias("date_prefix")
    )


def lookback_cutoff(spark: SparkSession, tables_dir: str, days: int = 365) -> DataFrame:
    """The publish-time cutoff text each run would send, ``days`` before the run."""
    return _run_times(spark, tables_dir).select("datetime", cutoff_of(F.col("datetime"), days).alias("cutoff"))


def channel_handle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel page's handle, from its first item's custom URL."""
    return _channel_pages(spark, tables_dir).select("path", handle_of(F.col("items")).alias("handle"))


def raw_object_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-empty channel page's raw object name: handle, entity and run stamp."""
    pages = _channel_pages(spark, tables_dir).where(F.size("items") > 0)
    name = object_name_of(handle_of(F.col("items")), "channel", run_stamp(F.col("path")))
    return pages.select("path", name.alias("object_name"))


def preview_pages(spark: SparkSession, tables_dir: str, rows: int = 30) -> DataFrame:
    """The first ``rows`` video page rows by path and landing time, with item counts."""
    pages = _video_pages(spark, tables_dir)
    return (
        pages.select("path", "landed_at", F.array_size("items").cast("int").alias("item_count"))
        .orderBy("path", "landed_at")
        .limit(rows)
    )


FLATTEN_VIDEO_DIM_SQL = star_sql("SELECT video_id, channel_id, published_at, title FROM vd_items")
FLATTEN_VIDEO_FACT_SQL = star_sql(
    "SELECT it.id AS video_id, it.statistics.viewCount AS views_count, it.statistics.likeCount AS likes_count, "
    "it.statistics.commentCount AS comments_count, it.statistics.favoriteCount AS favourite_count FROM vp_items"
)
FLATTEN_CHANNEL_FACT_SQL = star_sql(
    "SELECT it.id AS channel_id, it.statistics.viewCount AS view_count, it.statistics.subscriberCount AS subscriber_count, "
    "it.statistics.videoCount AS video_count, it.brandingSettings.channel.title AS title FROM cp_items"
)
FLATTEN_CHANNEL_DIM_SQL = star_sql("SELECT channel_id, channel_title, channel_description AS description FROM cd_items")
BUILD_VIDEO_FACT_SQL = star_sql("SELECT * FROM vf_bag")
BUILD_CHANNEL_FACT_SQL = star_sql("SELECT * FROM cf_bag")
