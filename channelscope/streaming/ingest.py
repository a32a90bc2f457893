"""Incremental ingest of newly landed files with Structured Streaming.

The landing folder is read as a stream of landing records ``(path,
landed_at, body)``. Each micro-batch is routed, checked and parsed in one pass
(:mod:`channelscope.sources.landing`), and then:

* files that cannot be ingested are written to a ``quarantine`` table with
  their reason, replacing that batch's partition, so a retry does not repeat them;
* video and channel facts are merged into the keyed, date-partitioned
  ``videos_fact`` and ``channels_fact`` tables;
* optionally the latest-row ``videos_dim`` and ``channels_dim`` are merged too,
  and the most-viewed report is rebuilt from the merged tables.

The stream's checkpoint records which files were taken; the sink's merges are
idempotent maxima, so a restart after a failure or a stop neither loses nor
repeats a file, and the tables do not depend on where the stream stopped.
The file source hands out files in arrival (modification time) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelscope import schemas
from channelscope.operators import flatten
from channelscope.plans.reports import top_viewed_report
from channelscope.schemas import CHANNEL_COUNTERS, VIDEO_COUNTERS
from channelscope.sources import landing, warehouse

_TABLE_DDL = {
    "videos_fact": schemas.VIDEOS_FACT,
    "channels_fact": schemas.CHANNELS_FACT,
    "videos_dim": f"{schemas.VIDEOS_DIM}, datetime TIMESTAMP_NTZ",
    "channels_dim": f"{schemas.CHANNELS_DIM}, datetime TIMESTAMP_NTZ",
}
VIDEO_DIM_ORDER = ["datetime", "title", "channel_id", "published_at"]
CHANNEL_DIM_ORDER = ["datetime", "channel_title", "channel_description"]


def landing_record_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of landing records from Parquet files appended to ``folder``."""
    reader = spark.readStream.schema(schemas.LANDING_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def raw_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landing records from raw files dropped anywhere under ``folder``.

    Each file is one record: its path relative to ``folder``, its modification
    time as ``landed_at``, and its whole text as ``body``.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return landing.raw_records(reader.load(folder), folder)


def ingest_batch(batch: DataFrame, batch_id: int, warehouse_dir: str, dimensions: bool = False,
                 report: bool = False) -> None:
    """Ingest one micro-batch of landing records into the tables under ``warehouse_dir``."""
    spark = batch.sparkSession
    parsed = landing.parse_landing(batch).persist()
    try:
        (
            landing.quarantined(parsed)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{warehouse_dir}/quarantine")
        )
        videos = landing.counted_pages(parsed, "video")
        channels = landing.counted_pages(parsed, "channel")
        warehouse.merge_keyed_partitions(
            spark, f"{warehouse_dir}/videos_fact", flatten.build_video_fact(videos),
            ["video_id", "datetime"], VIDEO_COUNTERS, _TABLE_DDL["videos_fact"],
        )
        warehouse.merge_keyed_partitions(
            spark, f"{warehouse_dir}/channels_fact", flatten.build_channel_fact(channels),
            ["channel_id", "datetime"], [*CHANNEL_COUNTERS, "title"], _TABLE_DDL["channels_fact"],
        )
        if dimensions:
            warehouse.merge_latest_rows(
                spark, f"{warehouse_dir}/videos_dim", flatten.video_items(videos), "video_id",
                VIDEO_DIM_ORDER, _TABLE_DDL["videos_dim"],
            )
            warehouse.merge_latest_rows(
                spark, f"{warehouse_dir}/channels_dim", flatten.channel_items(channels), "channel_id",
                CHANNEL_DIM_ORDER, _TABLE_DDL["channels_dim"],
            )
        if report:
            rebuild_top_viewed(spark, warehouse_dir)
    finally:
        parsed.unpersist()


def read_warehouse_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """A table the ingest maintains, without its partition column; empty when not yet written."""
    columns = [c.strip().split(" ")[0] for c in _TABLE_DDL[name].split(",")]
    partitioned = name.endswith("_fact")
    ddl = f"{_TABLE_DDL[name]}, {warehouse.PARTITION} DATE" if partitioned else _TABLE_DDL[name]
    table = warehouse.read_if_exists(spark, f"{warehouse_dir}/{name}", ddl)
    if table is None:
        table = spark.createDataFrame([], ddl)
    return table.select(*columns)


def rebuild_top_viewed(spark: SparkSession, warehouse_dir: str) -> None:
    """Recompute the most-viewed report from the merged tables and replace it."""
    report = top_viewed_report(
        read_warehouse_table(spark, warehouse_dir, "videos_fact"),
        read_warehouse_table(spark, warehouse_dir, "videos_dim"),
        read_warehouse_table(spark, warehouse_dir, "channels_dim"),
    )
    report.write.mode("overwrite").parquet(f"{warehouse_dir}/top_viewed_videos")


def start_ingest(
    records: DataFrame,
    warehouse_dir: str,
    checkpoint_dir: str,
    dimensions: bool = False,
    report: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest of a landing record stream; returns the running query.

    ``available_now`` takes everything landed so far and stops; otherwise the
    query keeps running with a ``processing_time`` trigger.
    """
    writer = records.writeStream.foreachBatch(
        lambda batch, batch_id: ingest_batch(batch, batch_id, warehouse_dir, dimensions, report)
    ).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
