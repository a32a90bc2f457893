"""Upkeep of the star tables: dates whose files landed late, and channels that are no longer tracked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.operators import flatten
from channelscope.plans.transform import TABLE_NAMES, snapshot_tables
from channelscope.session import stage, use_utc
from channelscope.sources import tables, warehouse
from channelscope.sources.warehouse import PARTITION

SNAPSHOT_SCHEMAS = {
    "videos_fact": schemas.VIDEOS_FACT,
    "videos_dim": f"{schemas.VIDEOS_DIM}, datetime TIMESTAMP_NTZ",
    "channels_fact": schemas.CHANNELS_FACT,
    "channels_dim": f"{schemas.CHANNELS_DIM}, datetime TIMESTAMP_NTZ",
}


def run_date(pages: DataFrame) -> Column:
    return F.to_date(flatten.run_time(pages))


def landed_in_time(pages: DataFrame) -> Column:
    """Whether a page landed before the midnight (UTC) that ends its run date; NULL without a real stamp."""
    return F.col("landed_at") < F.date_add(run_date(pages), 1).cast("timestamp")


def rebuild_dates(spark: SparkSession, video_pages: DataFrame, channel_pages: DataFrame, warehouse_dir: str) -> None:
    """Replace the partitions of all run dates of the given pages in the four tables, and no others.

    Facts are keyed and dimensions are stamped history, as a daily snapshot builds them. The pages
    must be all that count for their dates.
    """
    for name, rows in snapshot_tables(video_pages, channel_pages, dated=True).items():
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(f"{warehouse_dir}/{name}")


def rows_by_date(spark: SparkSession, warehouse_dir: str, dates: DataFrame) -> DataFrame:
    """``run_date``, ``table_name`` and ``n`` of every given date and table; 0 for empty partitions."""
    counted = []
    for name in TABLE_NAMES:
        schema = f"{SNAPSHOT_SCHEMAS[name]}, {PARTITION} DATE"
        table = warehouse.read_if_exists(spark, f"{warehouse_dir}/{name}", schema)
        table = spark.createDataFrame([], schema) if table is None else table
        rows = table.groupBy(F.col(PARTITION).alias("run_date")).agg(F.count("*").alias("n"))
        counted.append(dates.join(rows, "run_date", "left").select("run_date", F.lit(name).alias("table_name"), F.coalesce("n", F.lit(0)).alias("n")))
    return reduce(DataFrame.union, counted)


def repair_late_dates(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> DataFrame:
    """Rebuild the date partitions of the four tables that were built before all of their files had landed.

    A date is touched if a file of either entity landed after it was over; all four of its partitions are
    rebuilt from all its files. Running the job again changes nothing. Returns the rows per touched date
    and table, before and after.
    """
    use_utc(spark)
    pages = [tables.video_pages(spark, tables_dir), tables.channel_pages(spark, tables_dir)]
    late = [p.where(~landed_in_time(p)).select(run_date(p).alias("run_date")) for p in pages]
    dates = stage(late[0].union(late[1]).distinct(), "late_dates")
    before = stage(rows_by_date(spark, warehouse_dir, dates), "rows_before")
    touched = [p.join(dates, run_date(p) == dates["run_date"], "left_semi") for p in pages]
    rebuild_dates(spark, *touched, warehouse_dir)
    after = rows_by_date(spark, warehouse_dir, dates).withColumnRenamed("n", "rows_after")
    return before.withColumnRenamed("n", "rows_before").join(after, ["run_date", "table_name"])


def purge_unregistered_channels(spark: SparkSession, tables_dir: str, warehouse_dir: str) -> DataFrame:
    """Delete every channel that is not in the registry, with its videos and their snapshots, from the star tables.

    ``warehouse_dir`` holds the keyed facts, by date, and the latest-row dimensions. Rows without a channel
    stay. Dimensions are purged last, since they tell which channel a snapshot belongs to; a purge that broke
    off is finished by the next one. Returns the rows per table and channel, before and after.
    """
    use_utc(spark)
    keys = {"videos_fact": "video_id", "channels_fact": "channel_id", "videos_dim": "channel_id", "channels_dim": "channel_id"}
    partition = {name: PARTITION if name.endswith("_fact") else None for name in keys}
    schema = {
        name: f"{SNAPSHOT_SCHEMAS[name]}, {PARTITION} DATE" if partition[name] else SNAPSHOT_SCHEMAS[name] for name in keys
    }
    read = lambda name: spark.read.schema(schema[name]).parquet(f"{warehouse_dir}/{name}")
    owners = stage(read("videos_dim").select("video_id", "channel_id"), "owners")

    def rows() -> DataFrame:
        facts = read("videos_fact").select("video_id").join(owners, "video_id", "left")
        held = [facts if name == "videos_fact" else read(name) for name in keys]
        counted = [t.groupBy("channel_id").agg(F.count("*").alias("n")).withColumn("table_name", F.lit(n)) for n, t in zip(keys, held)]
        return reduce(DataFrame.unionByName, counted)

    before = stage(rows(), "rows_before")
    registered = tables.channel_registry(spark, tables_dir).select("channel_id")
    channels = before.select("channel_id").dropna().distinct().join(registered, "channel_id", "left_anti")
    channels = stage(channels, "unregistered")
    videos = stage(owners.join(channels, "channel_id", "left_semi").select("video_id"), "unregistered_videos")
    for name, key in keys.items():
        warehouse.delete_rows(spark, f"{warehouse_dir}/{name}", schema[name], key, videos if key == "video_id" else channels, partition[name])
    after = rows().select(F.col("table_name").alias("_table"), F.col("channel_id").alias("_channel"), F.col("n").alias("rows_after"))
    same = (F.col("table_name") == F.col("_table")) & F.col("channel_id").eqNullSafe(F.col("_channel"))
    return before.join(after, same, "left").select(
        "table_name", "channel_id", F.col("n").alias("rows_before"), F.coalesce("rows_after", F.lit(0)).alias("rows_after")
    )
