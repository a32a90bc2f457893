"""Incremental jobs: streaming ingest of the landing folder and merges into the archive's tables.

The streaming jobs read the landing records table of a tables folder
(``landing_files.parquet``) as a file stream; new record files dropped into
the folder are picked up by the next trigger. The merge jobs start from the
tables built from the archive and merge the newest landing folder into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.operators import flatten
from channelscope.plans import reports
from channelscope.plans.star import Star, channels_fact_of, videos_fact_of
from channelscope.schemas import CHANNEL_COUNTERS, VIDEO_COUNTERS, VIDEO_FACT_COLUMNS
from channelscope.session import new_work_dir, stage, use_utc
from channelscope.sources import files, landing, tables, warehouse
from channelscope.streaming.ingest import (
    CHANNEL_DIM_ORDER,
    VIDEO_DIM_ORDER,
    landing_record_stream,
    read_warehouse_table,
    start_ingest,
)

# As a glob, the table is found whether it is one file or a folder of files.
LANDING_TABLE = "landing_files.parque[t]"


def run_landing_ingest(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str,
    checkpoint_dir: str,
    dimensions: bool = False,
    report: bool = False,
    max_files_per_trigger: int | None = None,
) -> None:
    """Ingest every landing record file landed so far, then stop (``availableNow``)."""
    use_utc(spark)
    records = landing_record_stream(spark, f"{tables_dir}/{LANDING_TABLE}", max_files_per_trigger)
    query = start_ingest(records, warehouse_dir, checkpoint_dir, dimensions=dimensions, report=report)
    query.awaitTermination()


def _run(spark: SparkSession, tables_dir: str, name: str, **kwargs) -> str:
    work = new_work_dir(spark, name)
    run_landing_ingest(spark, tables_dir, f"{work}/warehouse", f"{work}/checkpoint", **kwargs)
    return f"{work}/warehouse"


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing folder into the keyed, date-partitioned video fact table.

    Returns that table after the stream has taken every landed file.
    """
    return read_warehouse_table(spark, _run(spark, tables_dir, "ingest"), "videos_fact")


def incremental_channel_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing folder into the keyed, date-partitioned channel fact table."""
    return read_warehouse_table(spark, _run(spark, tables_dir, "channel_ingest"), "channels_fact")


def streaming_top_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the most-viewed report current as landing files arrive; returns the final report."""
    warehouse_dir = _run(spark, tables_dir, "top_viewed", dimensions=True, report=True)
    columns = "video_title STRING, published_at TIMESTAMP_NTZ, views_count BIGINT, channel_title STRING"
    report = warehouse.read_if_exists(spark, f"{warehouse_dir}/top_viewed_videos", columns)
    return spark.createDataFrame([], columns) if report is None else report


# ---------------------------------------------------------------- merges into the archive's tables
#
# ``landed`` is the parsed landing folder, for callers that merge it into several tables; else it is parsed here.


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.parse_landing(tables.landing_files(spark, tables_dir)).drop("body")


def merge_landing_video_facts(
    spark: SparkSession, tables_dir: str, table_dir: str, landed: DataFrame | None = None
) -> None:
    """Merge the landing folder's video facts into the keyed table at ``table_dir``."""
    rows = flatten.build_video_fact(landing.counted_pages(landed or _landed(spark, tables_dir), "video"))
    warehouse.merge_keyed_partitions(spark, table_dir, rows, ["video_id", "datetime"], VIDEO_COUNTERS,
                                     schemas.VIDEOS_FACT)


def upsert_video_fact(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, landed: DataFrame | None = None
) -> DataFrame:
    """The keyed video facts of the archive with the newest landing folder merged in."""
    use_utc(spark)
    table_dir = f"{warehouse_dir or new_work_dir(spark, 'upsert')}/videos_fact"
    archive = videos_fact_of(tables.video_pages(spark, tables_dir))
    warehouse.merge_keyed_partitions(spark, table_dir, archive, ["video_id", "datetime"], VIDEO_COUNTERS,
                                     schemas.VIDEOS_FACT)
    merge_landing_video_facts(spark, tables_dir, table_dir, landed)
    return spark.read.schema(f"{schemas.VIDEOS_FACT}, snapshot_date DATE").parquet(table_dir).select(*VIDEO_FACT_COLUMNS)


def upsert_channel_fact(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, landed: DataFrame | None = None
) -> DataFrame:
    """The keyed channel facts of the archive with the newest landing folder merged in."""
    use_utc(spark)
    table_dir = f"{warehouse_dir or new_work_dir(spark, 'upsert')}/channels_fact"
    order = [*CHANNEL_COUNTERS, "title"]
    archive = channels_fact_of(tables.channel_pages(spark, tables_dir))
    warehouse.merge_keyed_partitions(spark, table_dir, archive, ["channel_id", "datetime"], order, schemas.CHANNELS_FACT)
    rows = flatten.build_channel_fact(landing.counted_pages(landed or _landed(spark, tables_dir), "channel"))
    warehouse.merge_keyed_partitions(spark, table_dir, rows, ["channel_id", "datetime"], order, schemas.CHANNELS_FACT)
    return spark.read.schema(f"{schemas.CHANNELS_FACT}, snapshot_date DATE").parquet(table_dir).drop("snapshot_date")


def merge_landing_video_dim(
    spark: SparkSession, tables_dir: str, table_dir: str, landed: DataFrame | None = None
) -> None:
    """Merge the landing folder's video items into the latest-row video dimension at ``table_dir``."""
    items = flatten.video_items(landing.counted_pages(landed or _landed(spark, tables_dir), "video"))
    warehouse.merge_latest_rows(spark, table_dir, items, "video_id", VIDEO_DIM_ORDER,
                                f"{schemas.VIDEOS_DIM}, datetime TIMESTAMP_NTZ")


def merge_landing_channel_dim(
    spark: SparkSession, tables_dir: str, table_dir: str, landed: DataFrame | None = None
) -> None:
    """Merge the landing folder's channel items into the latest-row channel dimension."""
    items = flatten.channel_items(landing.counted_pages(landed or _landed(spark, tables_dir), "channel"))
    warehouse.merge_latest_rows(spark, table_dir, items, "channel_id", CHANNEL_DIM_ORDER,
                                f"{schemas.CHANNELS_DIM}, datetime TIMESTAMP_NTZ")


def upsert_video_dim(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, landed: DataFrame | None = None
) -> DataFrame:
    """The current video dimension of the archive, upserted with the newest landing folder's items."""
    use_utc(spark)
    table_dir = f"{warehouse_dir or new_work_dir(spark, 'upsert')}/videos_dim"
    ddl = f"{schemas.VIDEOS_DIM}, datetime TIMESTAMP_NTZ"
    archive = flatten.video_items(tables.video_pages(spark, tables_dir))
    warehouse.merge_latest_rows(spark, table_dir, archive, "video_id", VIDEO_DIM_ORDER, ddl)
    merge_landing_video_dim(spark, tables_dir, table_dir, landed)
    return spark.read.schema(ddl).parquet(table_dir).select("video_id", "channel_id", "published_at", "title")


def upsert_channel_dim(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, landed: DataFrame | None = None
) -> DataFrame:
    """The current channel dimension of the archive, upserted with the newest landing folder's items."""
    use_utc(spark)
    table_dir = f"{warehouse_dir or new_work_dir(spark, 'upsert')}/channels_dim"
    ddl = f"{schemas.CHANNELS_DIM}, datetime TIMESTAMP_NTZ"
    archive = flatten.channel_items(tables.channel_pages(spark, tables_dir))
    warehouse.merge_latest_rows(spark, table_dir, archive, "channel_id", CHANNEL_DIM_ORDER, ddl)
    merge_landing_channel_dim(spark, tables_dir, table_dir, landed)
    return spark.read.schema(ddl).parquet(table_dir).select(F.col("channel_id"), "channel_title", "channel_description")


def build_star(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> None:
    """Merge the whole archive into the four tables at ``warehouse_dir``: facts keyed and by date, latest rows per id."""
    use_utc(spark)
    videos, channels = tables.video_pages(spark, tables_dir), tables.channel_pages(spark, tables_dir)
    warehouse.merge_keyed_partitions(
        spark, f"{warehouse_dir}/videos_fact", videos_fact_of(videos), ["video_id", "datetime"], VIDEO_COUNTERS, schemas.VIDEOS_FACT
    )
    warehouse.merge_keyed_partitions(
        spark, f"{warehouse_dir}/channels_fact", channels_fact_of(channels), ["channel_id", "datetime"], [*CHANNEL_COUNTERS, "title"],
        schemas.CHANNELS_FACT,
    )
    for name, items, key, order, ddl in (
        ("videos_dim", flatten.video_items(videos), "video_id", VIDEO_DIM_ORDER, schemas.VIDEOS_DIM),
        ("channels_dim", flatten.channel_items(channels), "channel_id", CHANNEL_DIM_ORDER, schemas.CHANNELS_DIM),
    ):
        warehouse.merge_latest_rows(spark, f"{warehouse_dir}/{name}", items, key, order, f"{ddl}, datetime TIMESTAMP_NTZ")


# ---------------------------------------------------------------- daily refresh


def refresh_reports(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merge the newest landing folder into the four tables and answer the four reports on them.

    Unusable landing files add nothing and are listed with their reason in the table
    ``quarantine``. Tables are kept under ``warehouse_dir`` and each report is written as
    CSV to its folder ``reports``; running the job again on the same files changes
    nothing. Returns the most-viewed report.
    """
    use_utc(spark)
    warehouse_dir = warehouse_dir or new_work_dir(spark, "refresh")
    landed = stage(_landed(spark, tables_dir), "landed")
    landing.quarantined(landed).write.mode("overwrite").parquet(f"{warehouse_dir}/quarantine")
    merged = Star(
        videos_fact=upsert_video_fact(spark, tables_dir, warehouse_dir, landed),
        videos_dim=upsert_video_dim(spark, tables_dir, warehouse_dir, landed),
        channels_fact=upsert_channel_fact(spark, tables_dir, warehouse_dir, landed),
        channels_dim=upsert_channel_dim(spark, tables_dir, warehouse_dir, landed),
    )
    top = stage(reports.top_viewed_report(merged.videos_fact, merged.videos_dim, merged.channels_dim), "top-viewed")
    answers = {
        "top_viewed_videos": top,
        "channel_video_trend": reports.video_trend_report(merged),
        "subscriber_history": reports.history_report(merged, "subscriber_count"),
        "video_count_history": reports.history_report(merged, "video_count"),
    }
    for name, rows in answers.items():
        files.write_csv(rows, f"{warehouse_dir}/reports/{name}")
    return top
