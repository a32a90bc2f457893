"""Keyed facts and latest-row dimensions.

Landed pages repeat: a file can land twice, a run can be retried, and a video
can be listed on two pages of one run. Facts are periodic snapshots keyed on
``(id, datetime)``; dimensions keep, per id, the attributes of the most recent
snapshot. Both are one aggregation: the greatest ``struct`` of the tie-break
columns wins, and Spark orders a struct field by field with NULL lowest, which
is exactly the rule "greatest first column, then the next, NULL lowest".
The aggregation combines map-side, so repeated files collapse before the
shuffle, and it is keyed on the video or channel id, never on a hot channel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.schemas import CHANNEL_COUNTERS, VIDEO_COUNTERS


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest, NULL lowest.

    Rows whose first key is NULL are dropped. ``within`` names columns that follow from the
    keys, such as the date of a time; they are kept, and sorting for the keys sorts by them first.
    """
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("best")
    return (
        df.where(F.col(keys[0]).isNotNull())
        .groupBy(*within, *keys)
        .agg(best)
        .select(*within, *keys, *[F.col(f"best.{c}").alias(c) for c in order])
    )


def keyed_video_fact(facts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per ``(video_id, datetime)``; the greatest counters win."""
    rows = greatest_per_key(facts, ["video_id", "datetime"], VIDEO_COUNTERS, within)
    return rows.select("video_id", *VIDEO_COUNTERS, "datetime", *within)


def keyed_channel_fact(facts: DataFrame) -> DataFrame:
    """One row per ``(channel_id, datetime)``; greatest counters, then title, win."""
    rows = greatest_per_key(facts, ["channel_id", "datetime"], [*CHANNEL_COUNTERS, "title"])
    return rows.select("channel_id", *CHANNEL_COUNTERS, "title", "datetime")


def latest_video_dim(items: DataFrame, keep_datetime: bool = False) -> DataFrame:
    """Per video, the attributes of its latest snapshot.

    Among items of that snapshot the greatest title wins, then channel id, then
    publish time. ``keep_datetime`` keeps the winning run time, which an
    incremental merge needs to compare against newer items.
    """
    rows = greatest_per_key(items, ["video_id"], ["datetime", "title", "channel_id", "published_at"])
    cols = ["video_id", "channel_id", "published_at", "title"]
    return rows.select(*cols, "datetime") if keep_datetime else rows.select(*cols)


def latest_channel_dim(items: DataFrame, keep_datetime: bool = False) -> DataFrame:
    """Per channel, branding title and description of its latest snapshot.

    Among items of that snapshot the greatest title wins, then description.
    A renamed channel shows its newest title.
    """
    rows = greatest_per_key(items, ["channel_id"], ["datetime", "channel_title", "channel_description"])
    cols = ["channel_id", "channel_title", "channel_description"]
    return rows.select(*cols, "datetime") if keep_datetime else rows.select(*cols)


def latest_video_stats(keyed_facts: DataFrame) -> DataFrame:
    """Each video's counters at its most recent snapshot (all six fact columns)."""
    rows = greatest_per_key(keyed_facts, ["video_id"], ["datetime", *VIDEO_COUNTERS])
    return rows.select("video_id", *VIDEO_COUNTERS, "datetime")


def stamped_channel_dim(items: DataFrame) -> DataFrame:
    """Channel dimension history: distinct attributes per run time."""
    return (
        items.where(F.col("channel_id").isNotNull())
        .select("channel_id", "channel_title", "channel_description", F.col("datetime").alias("extracted_datetime"))
        .distinct()
    )
