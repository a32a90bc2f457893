"""What a fetch run selects, stated over the tables instead of as API requests.

A run asks for the registered channels, lists each channel's videos published
within a lookback window, newest first in pages of 50, and resolves each
page's comma-separated id list to full video records. These jobs compute the
same selection from the archived pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.functions.names import raw_object_name
from channelscope.operators import flatten, keyed, ranking
from channelscope.plans.star import star_tables
from channelscope.plans.star_sql import star_sql
from channelscope.session import use_utc
from channelscope.sources import tables

# The run the archive was taken for: the newest landing folder's first run at 06:00 UTC.
DEFAULT_AS_OF = "2026-12-01 06:00:00"
LOOKBACK_DAYS = 365
PAGE_SIZE = 50
# The item kind of a video resource.
VIDEO_KIND = "vp#video"


def tracked_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of each registered channel that has page data."""
    s = star_tables(spark, tables_dir)
    registry = tables.channel_registry(spark, tables_dir)
    return registry.join(s.channels_dim, "channel_id", "inner").select("channel_name", "channel_id", "channel_title")


def videos_of_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos of the registered channels: latest attributes of items of kind video."""
    use_utc(spark)
    pages = tables.video_pages(spark, tables_dir)
    fields = dict(flatten.VIDEO_DIM_FIELDS, kind="kind")
    items = flatten.flatten_items(pages, fields, {"datetime": flatten.run_time(pages)})
    videos = keyed.latest_video_dim(items.where(F.col("kind") == VIDEO_KIND).drop("kind"))
    registry = tables.channel_registry(spark, tables_dir).select("channel_id")
    return videos.join(registry, "channel_id", "left_semi").select("channel_id", "video_id", "published_at")


def published_within(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Registered channels' videos published at or after ``as_of`` minus ``days``."""
    since = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    return videos_of_channels(spark, tables_dir).where(F.col("published_at") >= since)


def page_newest_first(
    spark: SparkSession, tables_dir: str, page_size: int = PAGE_SIZE, as_of: str = DEFAULT_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Each channel's recent videos, newest first, numbered into pages of ``page_size``.

    ``pos`` orders by publish time descending, then video id ascending. A very
    large channel is split by publish-time range before numbering.
    """
    recent = published_within(spark, tables_dir, as_of, days)
    numbered = ranking.number_within(recent, "channel_id", "published_at", [F.col("video_id").asc()], nulls_high=False)
    page = (F.floor((F.col("pos") - 1) / page_size) + 1).cast("int")
    return numbered.select("channel_id", "video_id", "published_at", "pos", page.alias("page"))


def batch_video_ids(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Each page's video ids as one comma-separated request list, in position order.

    A page holds at most ``page_size`` ids, so each group stays small. Takes the
    options of :func:`page_newest_first`.
    """
    pages = page_newest_first(spark, tables_dir, **selection)
    ordered = F.sort_array(F.collect_list(F.struct("pos", "video_id")))
    return pages.groupBy("channel_id", "page").agg(
        F.array_join(F.transform(ordered, lambda x: x["video_id"]), ",").alias("video_ids"),
        F.count("*").cast("int").alias("n_videos"),
    )


def lookup_video_details(spark: SparkSession, tables_dir: str, **selection) -> DataFrame:
    """Batched ids resolved to video records with their latest counters.

    Ids without a video record are dropped; counters are NULL for videos
    without any snapshot. Takes the options of :func:`page_newest_first`.
    """
    s = star_tables(spark, tables_dir)
    ids = batch_video_ids(spark, tables_dir, **selection).select(
        "channel_id", "page", F.explode(F.split("video_ids", ",")).alias("video_id")
    )
    stats = keyed.latest_video_stats(s.videos_fact).select("video_id", "views_count", "likes_count", "comments_count")
    titles = s.videos_dim.select("video_id", "title")
    return (
        ids.join(titles, "video_id", "inner")
        .join(stats, "video_id", "left")
        .select("channel_id", "page", "video_id", "title", "views_count", "likes_count", "comments_count")
    )


def channel_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current handle of every channel that has one: its newest custom URL without ``@``."""
    pages = tables.channel_pages(spark, tables_dir)
    fields = {"channel_id": "id", "url": "snippet.customUrl"}
    named = flatten.flatten_items(pages, fields, {"datetime": flatten.run_time(pages)}).where(F.col("url").isNotNull())
    newest = F.max(F.struct("datetime", F.replace("url", F.lit("@"), F.lit("")).alias("handle")))
    return named.groupBy("channel_id").agg(newest.alias("newest")).select("channel_id", "newest.handle")


def plan_fetch_run(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, days: int = LOOKBACK_DAYS, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Every raw file a fetch run would write, with the video ids each page requests.

    One channel file and at least one video page for each registered channel that
    has page data and a handle. The first page takes a channel's newest videos
    whatever their age; later pages keep to the lookback window.
    """
    use_utc(spark)
    run = F.lit(as_of).cast("timestamp_ntz")
    stamp = F.date_format(run, "yyyyMMddHHmmss")
    registry = tables.channel_registry(spark, tables_dir)
    channels = channel_handles(spark, tables_dir).join(registry, "channel_id", "left_semi")
    numbered = ranking.number_within(
        videos_of_channels(spark, tables_dir), "channel_id", "published_at", [F.col("video_id").asc()], nulls_high=False
    ).withColumn("page", (F.floor((F.col("pos") - 1) / page_size) + 1).cast("int"))
    asked = numbered.where((F.col("page") == 1) | (F.col("published_at") >= run - F.make_dt_interval(F.lit(days))))
    # A row without a video makes the first page of every channel.
    first = channels.select("channel_id", F.lit(1).alias("page"))
    listed = asked.select("channel_id", "page", F.struct("pos", "video_id").alias("video")).unionByName(first, allowMissingColumns=True)
    pages = listed.groupBy("channel_id", "page").agg(F.sort_array(F.collect_list("video")).alias("videos")).join(channels, "channel_id")
    video_files = pages.select(
        "channel_id", raw_object_name(F.col("handle"), "video_page", stamp, F.col("page")).alias("object_name"), "page",
        F.size("videos").alias("n_videos"), F.array_join("videos.video_id", ",").alias("video_ids"),
    )
    channel_files = channels.select("channel_id", raw_object_name(F.col("handle"), "channel", stamp).alias("object_name"))
    return video_files.unionByName(channel_files, allowMissingColumns=True)


_KIND_LATEST_SQL = (
    ", kind_items AS (SELECT it.id AS video_id, it.snippet.channelId AS channel_id, "
    "timezone('UTC', it.snippet.publishedAt) AS published_at, it.snippet.title AS title, datetime "
    "FROM vp_items WHERE it.kind = 'vp#video' AND it.id IS NOT NULL), "
    "registered AS (SELECT channel_id, video_id, published_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY datetime DESC NULLS LAST, title DESC NULLS LAST, "
    "channel_id DESC NULLS LAST, published_at DESC NULLS LAST) AS rn FROM kind_items) "
    "WHERE rn = 1 AND channel_id IN (SELECT channel_id FROM channel_registry)), "
    "recent AS (SELECT * FROM registered WHERE published_at >= TIMESTAMP '2026-12-01 06:00:00' - INTERVAL 365 DAY), "
    "paged AS (SELECT channel_id, video_id, published_at, CAST(pos AS INTEGER) AS pos, "
    "CAST((pos - 1) // 50 + 1 AS INTEGER) AS page FROM (SELECT *, row_number() OVER (PARTITION BY channel_id "
    "ORDER BY published_at DESC, video_id ASC) AS pos FROM recent)) "
)
TRACKED_CHANNELS_SQL = star_sql(
    "SELECT r.channel_name, r.channel_id, d.channel_title FROM channel_registry r JOIN channels_dim d ON r.channel_id = d.channel_id"
)
VIDEOS_OF_CHANNELS_SQL = star_sql(_KIND_LATEST_SQL + "SELECT * FROM registered")
PUBLISHED_WITHIN_SQL = star_sql(_KIND_LATEST_SQL + "SELECT * FROM recent")
PAGE_NEWEST_FIRST_SQL = star_sql(_KIND_LATEST_SQL + "SELECT * FROM paged")
BATCH_VIDEO_IDS_SQL = star_sql(
    _KIND_LATEST_SQL + "SELECT channel_id, page, string_agg(video_id, ',' ORDER BY pos) AS video_ids, "
    "CAST(count(*) AS INTEGER) AS n_videos FROM paged GROUP BY channel_id, page"
)
LOOKUP_VIDEO_DETAILS_SQL = star_sql(
    _KIND_LATEST_SQL + "SELECT p.channel_id, p.page, p.video_id, d.title, s.views_count, s.likes_count, s.comments_count "
    "FROM paged p JOIN videos_dim d ON p.video_id = d.video_id LEFT JOIN video_stats s ON p.video_id = s.video_id"
)
