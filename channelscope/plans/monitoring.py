"""Operational reports on the landing process: late files, missed channels, run volumes, retries and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.functions.counters import to_count
from channelscope.functions.names import base_name, page_entity, page_handle, route_stamp
from channelscope.functions.stamps import run_stamp, stamp_instant, stamp_time
from channelscope.operators import flatten
from channelscope.session import stage, use_utc
from channelscope.sources import landing, tables

LATE_AFTER_HOURS = 24


def late_landings(spark: SparkSession, tables_dir: str, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Page files that first landed more than ``hours`` after their run stamp."""
    use_utc(spark)
    paths = (
        tables.video_pages(spark, tables_dir).select("path", "landed_at", F.lit("video").alias("entity"))
        .unionByName(tables.channel_pages(spark, tables_dir).select("path", "landed_at", F.lit("channel").alias("entity")))
    )
    first = paths.groupBy("path", "entity").agg(F.min("landed_at").alias("first_landed"))
    timed = first.withColumn("stamp_time", stamp_instant(run_stamp(F.col("path"))))
    delay = (F.unix_micros("first_landed") - F.unix_micros("stamp_time")) / F.lit(3_600_000_000.0)
    return timed.select("path", "entity", "stamp_time", "first_landed", delay.alias("delay_hours")).where(
        F.col("delay_hours") > hours
    )


def missing_channel_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered channels without a channel page item on a run date.

    Run dates are the dates of the channel pages' stamps. The list of run dates
    is one aggregated row (one entry per calendar day of the span), broadcast
    to the registry and exploded: the candidate pairs are exactly the rows the
    report may return, before the anti-join with the channels seen that day.
    """
    use_utc(spark)
    pages = tables.channel_pages(spark, tables_dir)
    dated = pages.select(F.to_date(flatten.run_time(pages)).alias("run_date"), F.col("items.id").alias("ids"))
    run_dates = dated.where(F.col("run_date").isNotNull()).agg(F.collect_set("run_date").alias("run_dates"))
    present = dated.select("run_date", F.explode("ids").alias("channel_id")).where(F.col("channel_id").isNotNull())
    registry = tables.channel_registry(spark, tables_dir)
    candidates = registry.crossJoin(F.broadcast(run_dates)).select(
        F.explode("run_dates").alias("run_date"), "channel_name", "channel_id"
    )
    return candidates.join(present.distinct(), ["run_date", "channel_id"], "left_anti").select(
        "run_date", "channel_name", "channel_id"
    )


def run_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run time: video and channel files, video page rows and video items archived.

    Items are counted once per distinct video path.
    """
    use_utc(spark)
    videos = tables.video_pages(spark, tables_dir)
    channels = tables.channel_pages(spark, tables_dir)
    per_video_path = (
        videos.select("path", "landed_at", F.coalesce(F.array_size("items"), F.lit(0)).alias("n_items"))
        .groupBy("path")
        .agg(F.count("*").alias("rows"), F.min_by("n_items", "landed_at").alias("n_items"))
        .select(
            flatten.run_time(videos).alias("datetime"), F.lit(1).alias("video_file"), F.lit(0).alias("channel_file"),
            "rows", "n_items",
        )
    )
    per_channel_path = channels.select("path").distinct().select(
        flatten.run_time(channels).alias("datetime"), F.lit(0).alias("video_file"), F.lit(1).alias("channel_file"),
        F.lit(0).alias("rows"), F.lit(0).alias("n_items"),
    )
    return (
        per_video_path.unionByName(per_channel_path)
        .groupBy("datetime")
        .agg(
            F.sum("video_file").cast("bigint").alias("video_files"),
            F.sum("channel_file").cast("bigint").alias("channel_files"),
            F.sum("rows").cast("bigint").alias("video_rows"),
            F.sum("n_items").cast("bigint").alias("video_items"),
        )
    )


def fetch_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Runs and retries of a channel less than ``gap_seconds`` apart, as one fetch with its attempts and files."""
    use_utc(spark)
    paths = tables.video_pages(spark, tables_dir).select("path").union(tables.channel_pages(spark, tables_dir).select("path"))
    files = paths.distinct().select(
        page_handle("path").alias("handle"), page_entity("path").alias("entity"), stamp_time(route_stamp("path")).alias("run")
    )
    counts = [F.count_if(F.col("entity") == kind).alias(f"{kind}_files") for kind in ("video", "channel")]
    runs = files.dropna().groupBy("handle", "run").agg(*counts)
    # Sessions that touch are one session, and stamps are whole seconds.
    return runs.groupBy("handle", F.session_window("run", f"{gap_seconds - 1} seconds")).agg(
        F.min("run").alias("fetch_start"), F.max("run").alias("fetch_end"), F.count("*").alias("runs"),
        F.sum("video_files").alias("video_files"), F.sum("channel_files").alias("channel_files"),
    ).drop("session_window")


def redelivery_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows that the last delivery of a video file has beyond, or short of, its first one.

    Rows are compared as bags: each distinct row is counted on both sides, which
    combines before the shuffle. Only files delivered more than once are flattened.
    """
    use_utc(spark)
    archived = tables.video_pages(spark, tables_dir)
    archived = archived.select("path", "landed_at", flatten.run_time(archived).alias("datetime"), "items", F.lit(0).alias("place"))
    landed = landing.counted_pages(landing.parse_landing(tables.landing_files(spark, tables_dir)), "video")
    landed = landed.withColumn("place", F.lit(1))
    delivery = ["path", "landed_at", "place"]
    copies = archived.select(*delivery).union(landed.select(*delivery)).groupBy(*delivery).agg(F.count("*").alias("copies"))
    order = F.struct("landed_at", "path", "place", "copies")
    files = copies.groupBy(base_name("path").alias("file_name")).agg(
        F.count("*").alias("deliveries"), F.min(order).alias("first"), F.max(order).alias("last")
    ).where("deliveries > 1")
    files = stage(files, "redelivered")
    compared = files.select("file_name", F.explode(F.array(
        F.struct(F.lit("first").alias("side"), "first.*"), F.struct(F.lit("last").alias("side"), "last.*")
    )).alias("d")).select("file_name", "d.*")
    kept = ["file_name", "side", "copies", "datetime"]
    rows = [
        flatten.flatten_video_fact(pages.join(compared, delivery), kept) for pages in (archived, landed)
    ]
    counters = [to_count(F.col(c)).alias(c) for c in schemas.VIDEO_COUNTERS]
    facts = rows[0].union(rows[1]).select("file_name", "side", "copies", "video_id", *counters, "datetime")
    # A delivery archived several times holds each of its rows that many times.
    held = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, 1 / F.col("copies"))), F.lit(0)).alias(side)
    both = facts.groupBy("file_name", *schemas.VIDEO_FACT_COLUMNS).agg(held("first"), held("last"))
    both = both.select("file_name", F.round("first").cast("bigint").alias("first"), F.round("last").cast("bigint").alias("last"))
    totals = both.groupBy("file_name").agg(
        F.sum("first").alias("first_rows"), F.sum("last").alias("last_rows"), F.sum(F.least("first", "last")).alias("common_rows")
    )
    counts = ["first_rows", "last_rows", "common_rows"]
    return files.select("file_name", "deliveries").join(totals, "file_name", "left").fillna(0, counts).select(
        "file_name", "deliveries", *counts, (F.col("last_rows") - F.col("common_rows")).alias("beyond_rows"),
        (F.col("first_rows") - F.col("common_rows")).alias("short_rows"),
    )


_STAMP_SQL = r"try_strptime(NULLIF(regexp_extract(path, '([0-9]{14})\.json$', 1), ''), '%Y%m%d%H%M%S')"
LATE_LANDINGS_SQL = (
    "SELECT path, entity, stamp_time, first_landed, "
    "(epoch_us(first_landed) - epoch_us(stamp_time)) / 3600000000.0 AS delay_hours FROM ("
    f"SELECT path, entity, min(landed_at) AS first_landed, timezone('UTC', {_STAMP_SQL}) AS stamp_time FROM ("
    "SELECT path, landed_at, 'video' AS entity FROM video_pages UNION ALL "
    "SELECT path, landed_at, 'channel' AS entity FROM channel_pages) GROUP BY path, entity) "
    "WHERE (epoch_us(first_landed) - epoch_us(stamp_time)) / 3600000000.0 > 24"
)
MISSING_CHANNEL_RUNS_SQL = (
    f"WITH d AS (SELECT DISTINCT CAST({_STAMP_SQL} AS DATE) AS run_date FROM channel_pages "
    f"WHERE {_STAMP_SQL} IS NOT NULL), "
    f"p AS (SELECT DISTINCT CAST({_STAMP_SQL} AS DATE) AS run_date, unnest(items).id AS channel_id FROM channel_pages) "
    "SELECT d.run_date, r.channel_name, r.channel_id FROM d CROSS JOIN channel_registry r "
    "WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.run_date = d.run_date AND p.channel_id = r.channel_id)"
)
RUN_VOLUME_SQL = (
    f"WITH v AS (SELECT path, {_STAMP_SQL} AS datetime, count(*) AS n_rows, "
    "arg_min(coalesce(len(items), 0), landed_at) AS n_items FROM video_pages GROUP BY path), "
    f"c AS (SELECT DISTINCT path, {_STAMP_SQL} AS datetime FROM channel_pages), "
    "u AS (SELECT datetime, 1 AS vf, 0 AS cf, n_rows, n_items FROM v UNION ALL SELECT datetime, 0, 1, 0, 0 FROM c) "
    "SELECT datetime, CAST(sum(vf) AS BIGINT) AS video_files, CAST(sum(cf) AS BIGINT) AS channel_files, "
    "CAST(sum(n_rows) AS BIGINT) AS video_rows, CAST(sum(n_items) AS BIGINT) AS video_items FROM u GROUP BY datetime"
)
_NAME = r"regexp_extract(path, '([^/]*)_(video_page_[0-9]+|channel)_[0-9]{14}\.json$', "
FETCH_SESSIONS_SQL = (
    f"WITH files AS (SELECT DISTINCT path, {_NAME}1) AS handle, {_NAME}2) AS page, {_STAMP_SQL} AS run "
    "FROM (SELECT path FROM video_pages UNION ALL SELECT path FROM channel_pages)), "
    "runs AS (SELECT handle, run, count(*) FILTER (page <> 'channel') AS v, count(*) FILTER (page = 'channel') AS c FROM files "
    "WHERE page <> '' AND run IS NOT NULL GROUP BY handle, run), "
    "starts AS (SELECT *, CASE WHEN run - lag(run) OVER (PARTITION BY handle ORDER BY run) < INTERVAL 1 HOUR THEN 0 ELSE 1 END AS new FROM runs), "
    "fetches AS (SELECT *, sum(new) OVER (PARTITION BY handle ORDER BY run) AS n FROM starts) "
    "SELECT handle, min(run) AS fetch_start, max(run) AS fetch_end, count(*) AS runs, CAST(sum(v) AS BIGINT) AS video_files, "
    "CAST(sum(c) AS BIGINT) AS channel_files FROM fetches GROUP BY handle, n"
)
