"""From pages to rows: projections of ``items`` and one row per item.

A page row carries ``items``, an array of up to 50 nested records. The
``project_*`` steps keep one row per page with one array per column; the
``flatten_*`` steps turn every item into a row. Both address fields as
``items.<field>``, which Spark resolves to array-of-field extraction and
which Parquet nested-schema pruning pushes into the scan: a fact build reads
only ``items.id`` and ``items.statistics``, never titles or descriptions.

Empty or NULL ``items`` give no rows; a NULL struct on the way to a field
gives NULL. Repeated pages give repeated rows: these steps keep a bag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelscope.functions.counters import to_count
from channelscope.functions.stamps import published_wall_time, run_stamp, stamp_time, stamp_time_strict, utc_wall_time

# Output column -> field of a video item.
VIDEO_DIM_FIELDS = {
    "video_id": "id",
    "channel_id": "snippet.channelId",
    "published_at": "snippet.publishedAt",
    "title": "snippet.title",
}
VIDEO_FACT_FIELDS = {
    "video_id": "id",
    "views_count": "statistics.viewCount",
    "likes_count": "statistics.likeCount",
    "comments_count": "statistics.commentCount",
    "favourite_count": "statistics.favoriteCount",
}
# Output column -> field of a channel item. Titles come from the branding settings.
CHANNEL_FACT_FIELDS = {
    "channel_id": "id",
    "view_count": "statistics.viewCount",
    "subscriber_count": "statistics.subscriberCount",
    "video_count": "statistics.videoCount",
    "title": "brandingSettings.channel.title",
}
CHANNEL_DIM_FIELDS = {
    "channel_id": "id",
    "channel_title": "brandingSettings.channel.title",
    "description": "brandingSettings.channel.description",
}


def _field_type(pages: DataFrame, field: str) -> T.DataType:
    dtype = pages.select(F.col(f"items.{field}")).schema[0].dataType
    return dtype.elementType if isinstance(dtype, T.ArrayType) else dtype


def published_time(value: Column, dtype: T.DataType) -> Column:
    """A publish time as UTC wall time without zone.

    Archived pages store an instant; parsed JSON keeps the RFC 3339 text
    (unparsable text gives NULL).
    """
    if isinstance(dtype, T.TimestampNTZType):
        return value
    if isinstance(dtype, T.StringType):
        return published_wall_time(value)
    return utc_wall_time(value)


def run_time(pages: DataFrame, strict: bool = False) -> Column:
    """The run time of each page, from its file name (pages from a stream carry it).

    With ``strict`` an impossible stamp fails the job instead of giving NULL.
    Used inside the projection that also extracts the item fields, so that
    nested-schema pruning still reaches the scan.
    """
    if "datetime" in pages.columns:
        return F.col("datetime")
    parse = stamp_time_strict if strict else stamp_time
    return parse(run_stamp(F.col("path")))


def _project(pages: DataFrame, fields: dict[str, str], keep: list[str]) -> DataFrame:
    columns = []
    for name, field in fields.items():
        arr = F.col(f"items.{field}")
        if name == "published_at":
            dtype = _field_type(pages, field)
            arr = F.transform(arr, lambda v, d=dtype: published_time(v, d))
        columns.append(arr.alias(name))
    return pages.select(*keep, *columns)


def flatten_items(pages: DataFrame, fields: dict[str, str], keep: list[str] | dict[str, Column]) -> DataFrame:
    """One row per item with the given ``{output column: item field}`` and page-level ``keep`` columns."""
    keep = {k: F.col(k) for k in keep} if isinstance(keep, list) else keep
    # Page-level columns and field arrays are selected in one projection of their
    # own, below the generator, where nested-schema pruning can see them and
    # narrow the scan to exactly these fields.
    arrays = pages.select(
        *[c.alias(k) for k, c in keep.items()],
        *[F.col(f"items.{field}").alias(name) for name, field in fields.items()],
    )
    rows = arrays.select(*keep, F.inline(F.arrays_zip(*[F.col(name) for name in fields])))
    if "published_at" in fields:
        dtype = _field_type(pages, fields["published_at"])
        rows = rows.withColumn("published_at", published_time(F.col("published_at"), dtype))
    return rows


def project_video_dim(pages: DataFrame) -> DataFrame:
    """Per page: arrays of video id, channel id, publish time, title and tags."""
    fields = dict(VIDEO_DIM_FIELDS, tags="snippet.tags")
    return _project(pages, fields, ["path"])


def project_video_fact(pages: DataFrame) -> DataFrame:
    """Per page: arrays of video id and the four counters, still as text."""
    return _project(pages, VIDEO_FACT_FIELDS, ["path"])


def project_channel_fact(pages: DataFrame) -> DataFrame:
    """Per page: arrays of channel id, three counters as text and branding title."""
    return _project(pages, CHANNEL_FACT_FIELDS, ["path"])


def project_channel_dim(pages: DataFrame) -> DataFrame:
    """Per page: arrays of channel id and branding title, description and keywords."""
    fields = dict(CHANNEL_DIM_FIELDS, keywords="brandingSettings.channel.keywords")
    return _project(pages, fields, ["path"])


def flatten_video_dim(pages: DataFrame, keep: list[str] | dict[str, Column] | None = None) -> DataFrame:
    """One row per listed video: ``video_id``, ``channel_id``, ``published_at``, ``title``."""
    return flatten_items(pages, VIDEO_DIM_FIELDS, keep or [])


def flatten_video_fact(pages: DataFrame, keep: list[str] | dict[str, Column] | None = None) -> DataFrame:
    """One row per listed video with its four counters still as text."""
    return flatten_items(pages, VIDEO_FACT_FIELDS, keep or [])


def flatten_channel_fact(pages: DataFrame, keep: list[str] | dict[str, Column] | None = None) -> DataFrame:
    """One row per channel item with three counters as text and the branding title."""
    return flatten_items(pages, CHANNEL_FACT_FIELDS, keep or [])


def flatten_channel_dim(pages: DataFrame, keep: list[str] | dict[str, Column] | None = None) -> DataFrame:
    """One row per channel item: ``channel_id``, ``channel_title``, ``description``."""
    return flatten_items(pages, CHANNEL_DIM_FIELDS, keep or [])


def build_video_fact(pages: DataFrame) -> DataFrame:
    """Video fact rows: one per item, counters as BIGINT, ``datetime`` from the file name."""
    rows = flatten_items(pages, VIDEO_FACT_FIELDS, {"datetime": run_time(pages)})
    return rows.select(
        "video_id",
        *[to_count(F.col(c)).alias(c) for c in VIDEO_FACT_FIELDS if c != "video_id"],
        "datetime",
    )


def build_channel_fact(pages: DataFrame) -> DataFrame:
    """Channel fact rows: one per item, counters as BIGINT, ``datetime`` from the file name.

    A subscriber count the channel hides is NULL.
    """
    fields = dict(CHANNEL_FACT_FIELDS, hidden="statistics.hiddenSubscriberCount")
    rows = flatten_items(pages, fields, {"datetime": run_time(pages)})
    subscribers = F.when(~F.coalesce(F.col("hidden"), F.lit(False)), to_count(F.col("subscriber_count")))
    return rows.select(
        "channel_id",
        to_count(F.col("view_count")).alias("view_count"),
        subscribers.alias("subscriber_count"),
        to_count(F.col("video_count")).alias("video_count"),
        "title",
        "datetime",
    )


def video_items(pages: DataFrame) -> DataFrame:
    """Dimension attributes of every video item with its run time (a bag).

    Columns: ``video_id``, ``channel_id``, ``published_at``, ``title``, ``datetime``.
    """
    return flatten_items(pages, VIDEO_DIM_FIELDS, {"datetime": run_time(pages)})


def channel_items(pages: DataFrame) -> DataFrame:
    """Dimension attributes of every channel item with its run time (a bag).

    Columns: ``channel_id``, ``channel_title``, ``channel_description``, ``datetime``.
    """
    rows = flatten_items(pages, CHANNEL_DIM_FIELDS, {"datetime": run_time(pages)})
    return rows.withColumnRenamed("description", "channel_description")
