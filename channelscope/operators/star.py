"""Joins of the star schema.

All three are single-key left outer equi-joins. None forces a broadcast: the
dimension sides grow with the number of videos and channels, so the choice is
left to the planner and to adaptive execution, which switches to a broadcast
join once a side is measured small at run time and splits skewed partitions
of the fact side otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from channelscope.schemas import CHANNEL_COUNTERS, VIDEO_FACT_COLUMNS

ENRICHED_COLUMNS = [*VIDEO_FACT_COLUMNS, "channel_id", "published_at", "title"]


def join_video_fact_dim(videos_fact: DataFrame, videos_dim: DataFrame) -> DataFrame:
    """Every video snapshot with its video's channel, publish time and title.

    Snapshots of unknown videos keep NULL attributes; videos without
    snapshots do not appear.
    """
    dim = videos_dim.select("video_id", "channel_id", "published_at", "title")
    return videos_fact.join(dim, "video_id", "left").select(*ENRICHED_COLUMNS)


def join_video_channel(enriched: DataFrame, channels_dim: DataFrame) -> DataFrame:
    """Add the channel title; NULL when the channel is NULL or unknown."""
    titles = channels_dim.select("channel_id", "channel_title")
    return enriched.join(titles, "channel_id", "left").select(*ENRICHED_COLUMNS, "channel_title")


def join_channel_dim_fact(channels_dim: DataFrame, channels_fact: DataFrame) -> DataFrame:
    """Each known channel with each of its snapshots; channels without any keep one row."""
    facts = channels_fact.select("channel_id", *CHANNEL_COUNTERS, "datetime")
    return channels_dim.select("channel_id", "channel_title").join(facts, "channel_id", "left").select(
        "channel_id", "channel_title", *CHANNEL_COUNTERS, "datetime"
    )
