"""Reports that streams keep current while page files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelscope.plans.star_sql import star_sql
from channelscope.session import new_work_dir, use_utc
from channelscope.streaming import run_volume, view_drops
from channelscope.streaming.changes import page_stream


def streaming_run_volume(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Files and videos per hour of run time, very late files apart, after all files so far have been taken.

    With the same ``work_dir`` a later call goes on where the last one stopped.
    """
    use_utc(spark)
    work_dir = work_dir or new_work_dir(spark, "run_volume")
    videos, channels = (
        run_volume.landed_files(page_stream(spark, tables_dir, f"{kind}_pages", max_files_per_trigger), kind) for kind in ("video", "channel")
    )
    run_volume.count_landed(videos.unionByName(channels), work_dir)
    return run_volume.run_volume_by_hour(spark, work_dir)


def streaming_view_drops(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Runs at which a video had fewer views than at the run before, after all files so far have been taken.

    With the same ``work_dir`` a later call goes on where the last one stopped.
    """
    use_utc(spark)
    work_dir = work_dir or new_work_dir(spark, "view_drops")
    view_drops.watch_views(view_drops.landed_counts(page_stream(spark, tables_dir, "video_pages", max_files_per_trigger)), work_dir)
    return view_drops.current_drops(spark, work_dir)


_STAMP = r"try_strptime(NULLIF(regexp_extract(path, '([0-9]{14})\.json$', 1), ''), '%Y%m%d%H%M%S')"
STREAMING_RUN_VOLUME_SQL = f"""
WITH rows AS (
  SELECT path, landed_at, 'video' AS entity, coalesce(len(items), 0) AS n FROM video_pages
  UNION ALL SELECT path, landed_at, 'channel', 0 FROM channel_pages
), files AS (
  SELECT path, entity, {_STAMP} AS run, min(landed_at) AS landed, arg_min(n, landed_at) AS n FROM rows GROUP BY path, entity
), judged AS (SELECT *, landed > timezone('UTC', run) + INTERVAL 72 HOUR AS late FROM files WHERE run IS NOT NULL)
SELECT date_trunc('hour', run) AS run_hour, count(*) FILTER (entity = 'video' AND NOT late) AS video_files,
       count(*) FILTER (entity = 'channel' AND NOT late) AS channel_files,
       CAST(coalesce(sum(n) FILTER (NOT late), 0) AS BIGINT) AS video_items, count(*) FILTER (late) AS late_files
FROM judged GROUP BY 1
"""
STREAMING_VIEW_DROPS_SQL = star_sql(f""", counted AS (
  SELECT {_STAMP} AS datetime, unnest(items) AS it FROM video_pages
  WHERE landed_at <= timezone('UTC', {_STAMP}) + INTERVAL 7 DAY
), keyed AS (
  SELECT it.id AS video_id, datetime, max(CASE WHEN regexp_full_match(trim(it.statistics.viewCount), '[+-]?[0-9]+')
    THEN TRY_CAST(trim(it.statistics.viewCount) AS BIGINT) END) AS views_count
  FROM counted WHERE it.id IS NOT NULL GROUP BY ALL HAVING views_count IS NOT NULL
), runs AS (
  SELECT *, lag(datetime) OVER w AS prev_datetime, lag(views_count) OVER w AS prev_views_count
  FROM keyed WINDOW w AS (PARTITION BY video_id ORDER BY datetime)
)
SELECT video_id, datetime, views_count, prev_datetime, prev_views_count, prev_views_count - views_count AS views_lost
FROM runs WHERE views_count < prev_views_count AND datetime - prev_datetime <= INTERVAL 7 DAY
""")
