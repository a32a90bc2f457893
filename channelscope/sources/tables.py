"""Readers of the archived tables in a tables folder.

A tables folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``:

* ``video_pages`` and ``channel_pages`` - landed page files already parsed with
  the fixed schemas (``path``, ``landed_at``, ``kind``, ``etag``, ``items`` ...);
* ``landing_files`` - the newest landing folder as raw text (``path``,
  ``landed_at``, ``body``);
* ``channel_registry`` - the channels to track (``channel_name``, ``channel_id``).

Readers select only the columns a job needs so that Parquet column pruning,
including nested pruning inside ``items``, reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def video_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "video_pages")


def channel_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "channel_pages")


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files").select("path", "landed_at", "body")


def channel_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "channel_registry").select("channel_name", "channel_id")
