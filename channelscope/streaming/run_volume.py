"""How many files and videos each hour's runs delivered, counted as files land.

A file counts once, by its first delivery, and at the hour of its run. Files that land in time
are kept in the stream's state, one entry per path, until the run times of newer files have
moved on far enough; then the hour is finished and leaves the state. Files that land later than
the limit are listed apart by a second query that keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.functions.stamps import run_stamp, stamp_instant, stamp_time
from channelscope.streaming.changes import read_changes, start_changes

LATE_AFTER_HOURS = 72
# Hours stay in the state for longer than files may take, so that files read a little out of order still count.
KEPT_HOURS = 7 * 24
FILES = "entity STRING, path STRING, landed_at TIMESTAMP, n_items BIGINT"
LATE = "entity STRING, path STRING"


def landed_files(pages: DataFrame, entity: str) -> DataFrame:
    """``entity``, ``path``, ``run_time``, ``landed_at`` and ``n_items`` of every page file with a real run stamp."""
    return pages.select(
        F.lit(entity).alias("entity"), "path", stamp_instant(run_stamp(F.col("path"))).alias("run_time"), "landed_at",
        F.coalesce(F.array_size("items"), F.lit(0)).cast("bigint").alias("n_items"),
    ).where("run_time IS NOT NULL")


def count_landed(files: DataFrame, work_dir: str, late_after: int = LATE_AFTER_HOURS, kept: int = KEPT_HOURS) -> None:
    """Take all files that a stream of :func:`landed_files` has so far; results and checkpoints are kept under ``work_dir``."""
    in_time = F.col("landed_at") <= F.col("run_time") + F.make_dt_interval(hours=F.lit(late_after))
    first = F.min(F.struct("landed_at", "n_items")).alias("first")
    counted = (
        files.where(in_time).withWatermark("run_time", f"{max(kept, late_after)} hours")
        .groupBy(F.window("run_time", "1 hour"), "entity", "path").agg(first).select("entity", "path", "first.*")
    )
    queries = [
        start_changes(counted, f"{work_dir}/files", f"{work_dir}/checkpoints/files", "update"),
        start_changes(files.where(~in_time).select("entity", "path"), f"{work_dir}/late", f"{work_dir}/checkpoints/late"),
    ]
    for query in queries:
        query.awaitTermination()


def run_volume_by_hour(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row per clock hour of runs: files in time by entity, their videos, and late files."""
    changes = read_changes(spark, f"{work_dir}/files", FILES)
    files = changes.groupBy("entity", "path").agg(F.min_by("n_items", "landed_at").alias("n_items"))
    late = read_changes(spark, f"{work_dir}/late", LATE).select("entity", "path").distinct().join(files, ["entity", "path"], "left_anti")
    rows = files.select("*", F.lit(False).alias("late")).unionByName(late.select("*", F.lit(0).alias("n_items"), F.lit(True).alias("late")))
    hour = F.date_trunc("hour", stamp_time(run_stamp(F.col("path")))).cast("timestamp_ntz").alias("run_hour")
    in_time = lambda entity: F.count_if(~F.col("late") & (F.col("entity") == entity)).alias(f"{entity}_files")
    return rows.groupBy(hour).agg(
        in_time("video"), in_time("channel"), F.sum(F.when(F.col("entity") == "video", F.col("n_items")).otherwise(0)).alias("video_items"),
        F.count_if("late").alias("late_files"),
    )
