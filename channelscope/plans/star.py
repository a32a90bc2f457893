"""The current star schema, built from the archived page tables.

``videos_fact`` and ``channels_fact`` are keyed snapshots (one row per id and
run time); ``videos_dim`` and ``channels_dim`` hold the latest row per id.
Reports read these four, never the raw bag, so repeated files and retried
runs do not multiply their rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from channelscope.operators import flatten, keyed
from channelscope.session import use_utc
from channelscope.sources import tables


@dataclass(frozen=True)
class Star:
    videos_fact: DataFrame
    videos_dim: DataFrame
    channels_fact: DataFrame
    channels_dim: DataFrame


def videos_fact_of(video_pages: DataFrame) -> DataFrame:
    return keyed.keyed_video_fact(flatten.build_video_fact(video_pages))


def videos_dim_of(video_pages: DataFrame) -> DataFrame:
    return keyed.latest_video_dim(flatten.video_items(video_pages))


def channels_fact_of(channel_pages: DataFrame) -> DataFrame:
    return keyed.keyed_channel_fact(flatten.build_channel_fact(channel_pages))


def channels_dim_of(channel_pages: DataFrame) -> DataFrame:
    return keyed.latest_channel_dim(flatten.channel_items(channel_pages))


def star_of(video_pages: DataFrame, channel_pages: DataFrame) -> Star:
    """The four star tables of the given page tables (lazy DataFrames)."""
    return Star(
        videos_fact=videos_fact_of(video_pages),
        videos_dim=videos_dim_of(video_pages),
        channels_fact=channels_fact_of(channel_pages),
        channels_dim=channels_dim_of(channel_pages),
    )


def star_tables(spark: SparkSession, tables_dir: str) -> Star:
    """The star schema of the archived pages in ``tables_dir``."""
    use_utc(spark)
    return star_of(tables.video_pages(spark, tables_dir), tables.channel_pages(spark, tables_dir))
