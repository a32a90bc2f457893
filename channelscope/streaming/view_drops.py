"""Alerts when a video's view count falls from one run to the next, as files land.

The stream keeps each video's counts of recent runs, in overlapping periods of some weeks. A file
that lands out of order takes its place by run time, which can raise, change or withdraw an alert.
Whenever counts arrive in a period in which they ever fell, the alerts that stand in it are written
again, and the last ones count. Periods that are over leave the state, and with them videos without news.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.functions.counters import to_count
from channelscope.functions.stamps import run_stamp, stamp_instant
from channelscope.operators import flatten
from channelscope.streaming.changes import read_changes, start_changes

# A file counts if it landed within so many days of its run, and a run is compared with the one before if that is as near.
LANDED_WITHIN = COMPARED_WITHIN = 7
# The stream waits at least twice as long for late files, so that files read a little out of order still count.
WAIT_DAYS = 14
DROP = "run_time: TIMESTAMP, views_count: BIGINT, prev_run_time: TIMESTAMP, prev_views_count: BIGINT"
CHANGES = f"video_id STRING, period STRUCT<start: TIMESTAMP, end: TIMESTAMP>, drops ARRAY<STRUCT<{DROP}>>"


def landed_counts(pages: DataFrame, within: int = LANDED_WITHIN) -> DataFrame:
    """``video_id``, ``run_time`` and ``views_count`` of every listed video in files that landed in time."""
    run_time = stamp_instant(run_stamp(F.col("path")))
    fields = {"video_id": "id", "views": "statistics.viewCount"}
    rows = flatten.flatten_items(pages, fields, {"run_time": run_time, "landed_at": F.col("landed_at")})
    in_time = F.col("landed_at") <= F.col("run_time") + F.make_dt_interval(F.lit(within))
    return rows.where(in_time).select("video_id", "run_time", to_count(F.col("views")).alias("views_count")).dropna()


def find_drops(counts: DataFrame, compared_within: int = COMPARED_WITHIN, wait: int = WAIT_DAYS) -> DataFrame:
    """Changes of alerts in a stream of :func:`landed_counts`: the drops that stand in a video's period, maybe none any more."""
    # Each period begins with the last days of the one before, so that it holds all that its own later runs are compared with.
    period = F.window("run_time", f"{5 * compared_within} days", f"{4 * compared_within} days").alias("period")
    span = F.make_dt_interval(F.lit(compared_within))
    seen = F.sort_array(F.collect_set(F.struct("run_time", "views_count"))).alias("seen")
    periods = counts.withWatermark("run_time", f"{wait} days").groupBy("video_id", period).agg(seen)
    # Where counts never fell, whichever of them had landed, there is no alert to raise or withdraw.
    fell = periods.where(F.col("seen.views_count") != F.sort_array("seen.views_count"))

    # Of several counts of a run, the greatest is the last.
    last_of_run = lambda count, i: ~count["run_time"].eqNullSafe(F.get("seen", i + 1)["run_time"])
    runs = fell.select("video_id", "period", F.filter("seen", last_of_run).alias("runs"))

    def with_previous(count: Column, i: Column) -> Column:
        previous = F.get("runs", i - 1)
        return F.struct(
            count["run_time"].alias("run_time"), count["views_count"].alias("views_count"),
            previous["run_time"].alias("prev_run_time"), previous["views_count"].alias("prev_views_count"),
        )

    def is_drop(run: Column) -> Column:
        own = run["run_time"] >= F.col("period.start") + span
        return own & (run["views_count"] < run["prev_views_count"]) & (run["run_time"] <= run["prev_run_time"] + span)

    return runs.select("video_id", "period", F.filter(F.transform("runs", with_previous), is_drop).alias("drops"))


def watch_views(counts: DataFrame, work_dir: str) -> None:
    """Take all files that a stream of :func:`landed_counts` has so far; alerts and checkpoint are kept under ``work_dir``.

    Periods leave the state between batches, so an archive too large for the executors' memory is best taken some files at a time.
    """
    start_changes(find_drops(counts), f"{work_dir}/drops", f"{work_dir}/checkpoint", "update").awaitTermination()


def current_drops(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alerts that stand: one row per video and run whose views are below those of the run before."""
    changes = read_changes(spark, f"{work_dir}/drops", CHANGES)
    last = changes.groupBy("video_id", "period").agg(F.max_by("drops", "batch_id").alias("drops"))
    wall_time = lambda name: F.col(name).cast("timestamp_ntz")
    return last.select("video_id", F.inline("drops")).select(
        "video_id", wall_time("run_time").alias("datetime"), "views_count", wall_time("prev_run_time").alias("prev_datetime"),
        "prev_views_count", (F.col("prev_views_count") - F.col("views_count")).alias("views_lost"),
    )
