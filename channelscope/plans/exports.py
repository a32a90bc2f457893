"""Exports, loads and published zones.

* ``write_*_csv``: export a table as CSV with a header and read it back.
* ``load_*_csv``: export, then append the CSV folder to an empty table by
  column position, the way a warehouse ``COPY`` does.
* ``load_star_schema``: create the four warehouse tables and load all exports into them.
* ``read_report_csv``: read an exported report back with inferred types.
* ``write_raw_pages``: write archived pages as JSON partitioned by entity and stamp.
* ``publish_raw_zone`` / ``publish_processed_zone``: archive raw files and the
  built tables under snapshot-date partitions; republishing replaces only the
  dates present.

Every job writes under a fresh folder of the shared root unless given one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelscope import schemas
from channelscope.functions.names import page_handle, page_number_text
from channelscope.functions.stamps import run_stamp, stamp_time
from channelscope.plans import reports
from channelscope.plans.transform import by_date, plain_tables
from channelscope.session import new_work_dir, use_utc
from channelscope.sources import files, tables
from channelscope.sources.warehouse import create_star_schema

# Folder and CSV header of each exported table; the channel dimension's header
# names its description column "description".
EXPORTS = {
    "videos_fact": ("video_fact", schemas.VIDEO_FACT_COLUMNS),
    "videos_dim": ("video_dim", schemas.VIDEO_DIM_COLUMNS),
    "channels_fact": ("channel_fact", schemas.CHANNEL_FACT_COLUMNS),
    "channels_dim": ("channel_dim", ["channel_id", "channel_title", "description"]),
}
TABLE_SCHEMAS = {
    "videos_fact": schemas.VIDEOS_FACT,
    "videos_dim": schemas.VIDEOS_DIM,
    "channels_fact": schemas.CHANNELS_FACT,
    "channels_dim": schemas.CHANNELS_DIM,
}
COUNTERS = {"videos_fact": schemas.VIDEO_COUNTERS, "channels_fact": schemas.CHANNEL_COUNTERS}


def _built(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A table as the plain transform builds it (one row per item, repeats kept)."""
    use_utc(spark)
    t = plain_tables(tables.video_pages(spark, tables_dir), tables.channel_pages(spark, tables_dir))
    columns = T.StructType.fromDDL(TABLE_SCHEMAS[table]).fieldNames()
    return t[table].select(*columns)


def export_table(df: DataFrame, table: str, out_dir: str, decimal_counters: bool = False) -> str:
    """Write one table as CSV with its header into ``<out_dir>/<folder>``; returns the folder."""
    folder, header = EXPORTS[table]
    if decimal_counters and table in COUNTERS:
        df = files.counters_as_decimal_text(df, COUNTERS[table])
    path = f"{out_dir}/{folder}"
    files.write_export(df, path, header)
    return path


def _export_and_read(spark: SparkSession, tables_dir: str, table: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "export")
    path = export_table(_built(spark, tables_dir, table), table, out_dir)
    return files.read_csv(spark, path, schema=TABLE_SCHEMAS[table])


def write_video_fact_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the video fact table as CSV and return the rows read back."""
    return _export_and_read(spark, tables_dir, "videos_fact", out_dir)


def write_video_dim_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the video dimension as CSV and return the rows read back."""
    return _export_and_read(spark, tables_dir, "videos_dim", out_dir)


def write_channel_fact_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the channel fact table as CSV and return the rows read back."""
    return _export_and_read(spark, tables_dir, "channels_fact", out_dir)


def write_channel_dim_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the channel dimension as CSV and return the rows read back."""
    return _export_and_read(spark, tables_dir, "channels_dim", out_dir)


def csv_rows(spark: SparkSession, csv_dir: str, table: str) -> DataFrame:
    """The rows of a folder of CSV files as ``table`` types them, by column position, without header lines.

    Counter text such as ``12.0`` loads as 12; empty fields load as NULL.
    """
    target = T.StructType.fromDDL(TABLE_SCHEMAS[table])
    counters = set(COUNTERS.get(table, []))
    as_text = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name in counters else f.dataType) for f in target.fields]
    )
    rows = files.read_csv(spark, csv_dir, schema=as_text)
    rows = rows.withColumns({c: files.counter_text_as_count(F.col(c)) for c in counters}) if counters else rows
    return rows.select(*target.fieldNames())


def load_csv_folder(spark: SparkSession, csv_dir: str, table: str, table_dir: str) -> None:
    """Append a folder of CSV files to the Parquet files of a table, see :func:`csv_rows`."""
    csv_rows(spark, csv_dir, table).write.mode("append").parquet(table_dir)


def load_into_schema(spark: SparkSession, csv_dir: str, table: str, database: str) -> None:
    """Append a folder of CSV files to a table of the star schema; facts go to their snapshot date's partition."""
    rows = csv_rows(spark, csv_dir, table)
    if table.endswith("_fact"):
        rows = by_date(rows)
    rows.write.insertInto(f"`{database}`.`{table}`")


def _loaded(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Rows, ids and views that readers of a table find, per snapshot date."""
    rows = spark.table(f"`{database}`.`{table}`")
    first, views = rows.columns[0], next((c for c in ("views_count", "view_count") if c in rows.columns), None)
    dated = rows if views else rows.withColumn("snapshot_date", F.lit(None).cast("date"))
    return dated.groupBy("snapshot_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.nullif(F.col(first), F.lit(""))).alias("ids"),
        (F.sum(views) if views else F.max(F.lit(None).cast("bigint"))).alias("views_total"),
    ).select(F.lit(table).alias("table_name"), "*")


def load_star_schema(
    spark: SparkSession, tables_dir: str, database: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Create the four warehouse tables if absent and load the exported CSV folders into them.

    Facts are partitioned by snapshot date. Loads append, so a second one repeats all
    rows. Returns what readers then find in each table and snapshot date. Without
    ``database`` a new one is created.
    """
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "star")
    database = database or out_dir.rsplit("/", 1)[-1].replace("-", "_")
    create_star_schema(spark, database, f"{out_dir}/tables")
    for table in EXPORTS:
        csv_dir = export_table(_built(spark, tables_dir, table), table, f"{out_dir}/csv", decimal_counters=True)
        load_into_schema(spark, csv_dir, table, database)
    return reduce(DataFrame.unionByName, [_loaded(spark, database, table) for table in EXPORTS])


def _load(spark: SparkSession, tables_dir: str, table: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "load")
    csv_dir = export_table(_built(spark, tables_dir, table), table, f"{out_dir}/csv", decimal_counters=True)
    table_dir = f"{out_dir}/{table}"
    load_csv_folder(spark, csv_dir, table, table_dir)
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_dir)


def load_video_fact_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export video facts as CSV, load the folder into an empty table, return the table."""
    return _load(spark, tables_dir, "videos_fact", out_dir)


def load_video_dim_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the video dimension as CSV, load it into an empty table, return the table."""
    return _load(spark, tables_dir, "videos_dim", out_dir)


def load_channel_fact_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export channel facts as CSV, load the folder into an empty table, return the table."""
    return _load(spark, tables_dir, "channels_fact", out_dir)


def load_channel_dim_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the channel dimension as CSV, load it into an empty table, return the table.

    The header says ``description``; by position it lands in ``channel_description``.
    """
    return _load(spark, tables_dir, "channels_dim", out_dir)


# Columns of the report, with the types they have whatever their values look like.
REPORT_TYPES = {
    "video_title": "string", "published_at": "timestamp", "views_count": "bigint", "likes_count": "bigint",
    "comments_count": "bigint", "favourite_count": "bigint", "channel_title": "string",
}


def read_report_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the channel video trend as CSV and read it back with the types of its columns.

    The types are known, so no scan infers them and a title such as ``007`` stays text.
    """
    out_dir = out_dir or new_work_dir(spark, "report")
    path = f"{out_dir}/channel_video_trend"
    files.write_csv(reports.channel_video_trend(spark, tables_dir), path)
    return files.read_csv(spark, path, schema=", ".join(f"{c} {t}" for c, t in REPORT_TYPES.items()), infer=True)


# ---------------------------------------------------------------- raw pages and zones


def _with_page_keys(pages: DataFrame, entity: str) -> DataFrame:
    path = F.col("path")
    return pages.select(
        "path", "landed_at", "kind", "etag", "items",
        page_handle(path).alias("handle"), page_number_text(path).alias("page_no"),
        F.lit(entity).alias("entity"), run_stamp(path).alias("stamp"),
    )


def write_raw_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write archived pages as JSON partitioned by entity and stamp, then count what reads back.

    Handle and page number stay as columns. Returns one row per
    ``(entity, stamp)`` with ``page_count`` and ``item_count``.
    """
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "raw_pages")
    for entity, pages in (("video", tables.video_pages(spark, tables_dir)),
                          ("channel", tables.channel_pages(spark, tables_dir))):
        files.write_json_pages(_with_page_keys(pages, entity), out_dir, ["entity", "stamp"])
    counted = None
    for entity, schema in (("video", schemas.VIDEO_PAGE), ("channel", schemas.CHANNEL_PAGE)):
        full = f"{schema}, path STRING, landed_at TIMESTAMP, handle STRING, page_no STRING, entity STRING, stamp STRING"
        back = files.read_json_pages(spark, f"{out_dir}/entity={entity}", full, base_path=out_dir)
        part = back.groupBy("entity", "stamp").agg(
            F.count("*").alias("page_count"),
            F.sum(F.coalesce(F.array_size("items"), F.lit(0))).cast("bigint").alias("item_count"),
        )
        counted = part if counted is None else counted.unionByName(part)
    return counted


def read_raw_pages(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """Pages written by :func:`write_raw_pages`, read back with the fixed schema of ``entity``."""
    schema = schemas.VIDEO_PAGE if entity == "video" else schemas.CHANNEL_PAGE
    full = f"{schema}, path STRING, landed_at TIMESTAMP, handle STRING, page_no STRING, entity STRING, stamp STRING"
    return files.read_json_pages(spark, f"{folder}/entity={entity}", full, base_path=folder)


def publish_raw_zone(spark: SparkSession, tables_dir: str, zone_dir: str | None = None) -> DataFrame:
    """Archive every landed file, body unchanged, under its snapshot-date partition.

    Files without a real stamp go to the NULL partition. Republishing replaces
    only the dates present in the input. Returns ``path``, ``snapshot_date``
    and ``body_bytes`` of the archived files, read back.
    """
    use_utc(spark)
    zone_dir = zone_dir or new_work_dir(spark, "raw_zone")
    records = tables.landing_files(spark, tables_dir)
    dated = records.withColumn("snapshot_date", F.to_date(stamp_time(run_stamp(F.col("path"))))).hint(
        "rebalance", "snapshot_date"
    )
    (
        dated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(zone_dir)
    )
    back = spark.read.schema(f"{schemas.LANDING_RECORD}, snapshot_date DATE").parquet(zone_dir)
    return back.join(records.select("path"), "path", "left_semi").select(
        "path", "snapshot_date", F.octet_length("body").cast("bigint").alias("body_bytes")
    )


def publish_processed_zone(spark: SparkSession, tables_dir: str, zone_dir: str | None = None) -> DataFrame:
    """Publish the four built tables as CSV under table folders and snapshot-date partitions.

    Rows are placed by the run date of their source file; republishing a date
    replaces it and leaves other dates. Returns the data rows per
    ``(table_folder, snapshot_date)``, counted from the published files.
    """
    use_utc(spark)
    zone_dir = zone_dir or new_work_dir(spark, "processed_zone")
    built = plain_tables(tables.video_pages(spark, tables_dir), tables.channel_pages(spark, tables_dir))
    result = None
    for table, (folder, header) in EXPORTS.items():
        columns = T.StructType.fromDDL(TABLE_SCHEMAS[table]).fieldNames()
        rows = built[table].select(*columns, F.to_date("datetime").alias("snapshot_date")).hint(
            "rebalance", "snapshot_date"
        )
        path = f"{zone_dir}/{folder}"
        files.write_csv(rows, path, header_names=header, partition_by=["snapshot_date"], dynamic=True)
        schema = T.StructType.fromDDL(TABLE_SCHEMAS[table]).add("snapshot_date", T.DateType())
        back = files.read_csv(spark, path, schema=schema)
        part = back.groupBy("snapshot_date").count().select(
            F.lit(folder).alias("table_folder"), "snapshot_date", F.col("count").alias("row_count")
        )
        result = part if result is None else result.unionByName(part)
    return result

