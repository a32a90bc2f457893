"""Dataflows that build and check the four tables.

* :func:`transform_landing` turns every archived page into the four tables in
  one scan per entity and writes them.
* :func:`transform_raw_folder` does the same from a folder of raw JSON files.
* :func:`daily_snapshot` rebuilds one run date's partitions from that date's
  files only; it can be retried any number of times with the same result.
* :func:`check_columns`, :func:`check_primary_keys` and
  :func:`check_foreign_keys` report rows that break the declared table rules.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.functions.counters import to_count
from channelscope.operators import checks, flatten, keyed
from channelscope.plans.star import star_tables
from channelscope.plans.star_sql import star_sql
from channelscope.schemas import CHANNEL_DIM_COLUMNS, VIDEO_COUNTERS, VIDEO_DIM_COLUMNS, VIDEO_FACT_COLUMNS
from channelscope.session import new_work_dir, stage, use_utc
from channelscope.sources import landing, tables

TABLE_NAMES = ("videos_fact", "videos_dim", "channels_fact", "channels_dim")
# Schemas of the tables as written: facts carry their snapshot-date partition column.
WRITTEN_SCHEMAS = {
    "videos_fact": f"{schemas.VIDEOS_FACT}, snapshot_date DATE",
    "videos_dim": schemas.VIDEOS_DIM,
    "channels_fact": f"{schemas.CHANNELS_FACT}, snapshot_date DATE",
    "channels_dim": schemas.CHANNELS_DIM,
}
# The run date a daily rebuild takes when none is given.
DEFAULT_RUN_DATE = "2026-11-15"


def _video_items(video_pages: DataFrame) -> DataFrame:
    fields = {**flatten.VIDEO_FACT_FIELDS, **flatten.VIDEO_DIM_FIELDS}
    return flatten.flatten_items(video_pages, fields, {"datetime": flatten.run_time(video_pages)})


def _channel_items(channel_pages: DataFrame) -> DataFrame:
    fields = {
        **flatten.CHANNEL_FACT_FIELDS,
        "hidden": "statistics.hiddenSubscriberCount",
        "channel_title": "brandingSettings.channel.title",
        "channel_description": "brandingSettings.channel.description",
    }
    return flatten.flatten_items(channel_pages, fields, {"datetime": flatten.run_time(channel_pages)})


def _video_fact_rows(items: DataFrame) -> DataFrame:
    return items.select("video_id", *[to_count(F.col(c)).alias(c) for c in VIDEO_COUNTERS], "datetime")


def _channel_fact_rows(items: DataFrame) -> DataFrame:
    hidden = F.coalesce(F.col("hidden"), F.lit(False))
    return items.select(
        "channel_id",
        to_count(F.col("view_count")).alias("view_count"),
        F.when(~hidden, to_count(F.col("subscriber_count"))).alias("subscriber_count"),
        to_count(F.col("video_count")).alias("video_count"),
        "title",
        "datetime",
    )


def plain_tables(video_pages: DataFrame, channel_pages: DataFrame) -> dict[str, DataFrame]:
    """The four tables as the plain transform gives them: one row per item, repeats kept.

    Dimension rows keep ``datetime`` so they can be published by snapshot date.
    """
    v = _video_items(video_pages)
    c = _channel_items(channel_pages)
    return {
        "videos_fact": _video_fact_rows(v),
        "videos_dim": v.select(*VIDEO_DIM_COLUMNS, "datetime"),
        "channels_fact": _channel_fact_rows(c),
        "channels_dim": c.select(*CHANNEL_DIM_COLUMNS, "datetime"),
    }


def by_date(rows: DataFrame, arranged: bool = False) -> DataFrame:
    """Rows with ``snapshot_date``, rebalanced by it for a date-partitioned write.

    Without this, every task writes one file per date it holds, so a rebuild of
    the whole archive would write tasks x dates small files. The rebalance lets
    adaptive execution size the write partitions: small dates are coalesced and
    a heavy date is split into several files. Rows that are ``arranged`` by run
    time already stay where they are.
    """
    dated = rows.withColumn("snapshot_date", F.to_date("datetime"))
    return dated if arranged else dated.hint("rebalance", "snapshot_date")


def write_tables(
    video_pages: DataFrame, channel_pages: DataFrame, out_dir: str, mode: str = "overwrite"
) -> dict[str, str]:
    """Write the four plain tables under ``out_dir``; facts partitioned by snapshot date.

    Each entity is scanned and flattened once: the flattened items are written to
    the shared folder for the two tables built from them, so that nothing is held
    on executors and a lost one costs no second scan.
    """
    paths = {}
    for entity, pages, build in (
        ("videos", video_pages, (_video_items, _video_fact_rows, VIDEO_DIM_COLUMNS)),
        ("channels", channel_pages, (_channel_items, _channel_fact_rows, CHANNEL_DIM_COLUMNS)),
    ):
        items_of, facts_of, dim_columns = build
        items = stage(items_of(pages), f"items-{entity}")
        fact_path, dim_path = f"{out_dir}/{entity}_fact", f"{out_dir}/{entity}_dim"
        by_date(facts_of(items)).write.mode(mode).partitionBy("snapshot_date").parquet(fact_path)
        items.select(*dim_columns).write.mode(mode).parquet(dim_path)
        paths[f"{entity}_fact"], paths[f"{entity}_dim"] = fact_path, dim_path
    return paths


def transform_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn all archived page files into the four tables, write them, and count their rows.

    Returns ``table_name`` and ``row_count`` of each written table, read back.
    """
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "transform")
    paths = write_tables(tables.video_pages(spark, tables_dir), tables.channel_pages(spark, tables_dir), out_dir)
    counts = [
        spark.read.schema(WRITTEN_SCHEMAS[name]).parquet(paths[name]).groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
        for name in TABLE_NAMES
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def _added(pages: DataFrame, entity: str) -> DataFrame:
    """What each page adds to the fact and the dimension table of its entity."""
    views = F.filter(F.transform("items.statistics.viewCount", lambda v: to_count(v)), lambda v: v.isNotNull())
    total = F.when(F.size(views) > 0, F.aggregate(views, F.lit(0).cast("bigint"), lambda a, v: a + v))
    fed = F.array(
        F.struct(F.lit(f"{entity}_fact").alias("table_name"), total.alias("views_total")),
        F.struct(F.lit(f"{entity}_dim").alias("table_name"), F.lit(None).cast("bigint").alias("views_total")),
    )
    rows = F.coalesce(F.array_size("items"), F.lit(0)).cast("bigint").alias("row_count")
    return pages.select("path", rows, F.inline(fed)).select("path", "table_name", "row_count", "views_total")


def transform_raw_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Turn a folder of raw JSON page files, as a fetch run leaves them, into the four tables.

    Unusable files are listed with their reason in the table ``quarantine``. The others
    are parsed once and feed the tables by the rules of :func:`transform_landing`.
    Returns the rows and views that each file adds to each table.
    """
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "transform")
    records = landing.read_raw_folder(spark, folder)
    parsed = stage(landing.parse_landing(records).drop("body"), "parsed")
    landing.quarantined(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    videos, channels = landing.counted_pages(parsed, "video"), landing.counted_pages(parsed, "channel")
    write_tables(videos, channels, out_dir)
    return _added(videos, "videos").unionByName(_added(channels, "channels"))


# ---------------------------------------------------------------- checks


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of star-table values breaking NOT NULL, byte-length and 32-bit rules."""
    s = star_tables(spark, tables_dir)
    frames = {"videos_fact": s.videos_fact, "videos_dim": s.videos_dim,
              "channels_fact": s.channels_fact, "channels_dim": s.channels_dim}
    result = None
    for name, rules in checks.COLUMN_RULES.items():
        part = checks.column_violations(frames[name], name, rules)
        result = part if result is None else result.unionByName(part)
    return result


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate keys in the tables as the plain transform writes them."""
    use_utc(spark)
    t = plain_tables(tables.video_pages(spark, tables_dir), tables.channel_pages(spark, tables_dir))
    parts = [
        checks.duplicate_keys(t["videos_fact"], "videos_fact", "video_id", "datetime"),
        checks.duplicate_keys(t["channels_fact"], "channels_fact", "channel_id", "datetime"),
        checks.duplicate_keys(t["videos_dim"], "videos_dim", "video_id", None),
        checks.duplicate_keys(t["channels_dim"], "channels_dim", "channel_id", None),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan keys on the three star relationships."""
    s = star_tables(spark, tables_dir)
    return (
        checks.orphan_keys(s.channels_fact, "channel_id", s.channels_dim, "channel_id", "channels_fact.channel_id")
        .unionByName(checks.orphan_keys(s.videos_dim, "channel_id", s.channels_dim, "channel_id", "videos_dim.channel_id"))
        .unionByName(checks.orphan_keys(s.videos_fact, "video_id", s.videos_dim, "video_id", "videos_fact.video_id"))
    )


CHECK_FOREIGN_KEYS_SQL = star_sql(
    "SELECT 'channels_fact.channel_id' AS relationship, channel_id AS child_key, count(*) AS child_rows "
    "FROM channels_fact WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channels_dim) "
    "GROUP BY channel_id UNION ALL "
    "SELECT 'videos_dim.channel_id', channel_id, count(*) FROM videos_dim WHERE channel_id IS NOT NULL "
    "AND channel_id NOT IN (SELECT channel_id FROM channels_dim) GROUP BY channel_id UNION ALL "
    "SELECT 'videos_fact.video_id', video_id, count(*) FROM videos_fact WHERE video_id IS NOT NULL "
    "AND video_id NOT IN (SELECT video_id FROM videos_dim) GROUP BY video_id"
)
CHECK_PRIMARY_KEYS_SQL = star_sql(
    "SELECT 'videos_fact' AS table_name, video_id AS id, datetime, count(*) AS copies FROM vf_bag "
    "WHERE video_id IS NOT NULL GROUP BY video_id, datetime HAVING count(*) > 1 UNION ALL "
    "SELECT 'channels_fact', channel_id, datetime, count(*) FROM cf_bag WHERE channel_id IS NOT NULL "
    "GROUP BY channel_id, datetime HAVING count(*) > 1 UNION ALL "
    "SELECT 'videos_dim', video_id, NULL::TIMESTAMP, count(*) FROM vd_items WHERE video_id IS NOT NULL "
    "GROUP BY video_id HAVING count(*) > 1 UNION ALL "
    "SELECT 'channels_dim', channel_id, NULL::TIMESTAMP, count(*) FROM cd_items WHERE channel_id IS NOT NULL "
    "GROUP BY channel_id HAVING count(*) > 1"
)


# ---------------------------------------------------------------- daily rebuild


def _on_date(pages: DataFrame, run_date: date) -> DataFrame:
    return pages.where(F.to_date(flatten.run_time(pages)) == F.lit(run_date))


def _distinct_by_date(rows: DataFrame) -> DataFrame:
    """Distinct rows of arranged ones with their ``snapshot_date``, found by sorting, so that dates come out in order."""
    equal = Window.partitionBy("snapshot_date", *rows.columns).orderBy("datetime")
    return by_date(rows, arranged=True).withColumn("copy", F.row_number().over(equal)).where("copy = 1").drop("copy")


def snapshot_tables(video_pages: DataFrame, channel_pages: DataFrame, dated: bool = False) -> dict[str, DataFrame]:
    """The four tables of one batch of pages: keyed facts and stamped dimension history.

    The items of each entity are written once and read for both of its tables.

    ``dated`` tables have ``snapshot_date`` and no rows without a run time, and are laid out for a
    date-partitioned write. Video items are dealt by ranges of run time and id for that: equal keys
    meet in one task, a task holds few dates, and a heavy date is split by id. So one shuffle serves
    both the keys and the write. Channel items are few, and combine before their shuffles.
    """
    v = stage(_video_items(video_pages), "snapshot-videos")
    c = stage(_channel_items(channel_pages), "snapshot-channels")
    if dated:
        v = v.where("datetime IS NOT NULL").repartitionByRange("datetime", "video_id")
    video_facts = _video_fact_rows(v)
    video_attributes = v.where(F.col("video_id").isNotNull()).select(*VIDEO_DIM_COLUMNS, "datetime")
    channels = {
        "channels_fact": keyed.keyed_channel_fact(_channel_fact_rows(c)),
        "channels_dim": c.where(F.col("channel_id").isNotNull()).select(*CHANNEL_DIM_COLUMNS, "datetime").distinct(),
    }
    if not dated:
        return {"videos_fact": keyed.keyed_video_fact(video_facts), "videos_dim": video_attributes.distinct(), **channels}
    return {
        "videos_fact": keyed.keyed_video_fact(by_date(video_facts, arranged=True), within=["snapshot_date"]),
        "videos_dim": _distinct_by_date(video_attributes),
        **{name: by_date(rows.where("datetime IS NOT NULL")) for name, rows in channels.items()},
    }


def publish_snapshot(batch: dict[str, DataFrame], warehouse_dir: str, run_date: date) -> None:
    """Replace ``run_date``'s partition of each of the four tables, also by nothing when it has no rows.

    Other dates stay untouched, so rerunning a date changes nothing.
    """
    for name, rows in batch.items():
        rows.write.mode("overwrite").parquet(f"{warehouse_dir}/{name}/snapshot_date={run_date}")


def daily_snapshot(
    spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``run_date``'s partitions of the four tables from that date's page files.

    Facts are keyed on ``(id, datetime)``; dimensions are stored as stamped
    history. Returns the rebuilt ``videos_fact`` partition, read back.
    """
    use_utc(spark)
    day = date.fromisoformat(run_date)
    warehouse_dir = warehouse_dir or new_work_dir(spark, "warehouse")
    batch = snapshot_tables(
        _on_date(tables.video_pages(spark, tables_dir), day), _on_date(tables.channel_pages(spark, tables_dir), day)
    )
    publish_snapshot(batch, warehouse_dir, day)
    partition = f"{warehouse_dir}/videos_fact/snapshot_date={day}"
    return spark.read.schema(schemas.VIDEOS_FACT).parquet(partition).select(*VIDEO_FACT_COLUMNS)


CHECK_COLUMNS_SQL = star_sql(
    "SELECT 'videos_fact' AS table_name, 'video_id' AS column_name, 'not_null' AS rule, count_if(video_id IS NULL) AS violations FROM videos_fact UNION ALL "
    "SELECT 'videos_fact', 'video_id', 'max_bytes', count_if(octet_length(encode(video_id)) > 11) FROM videos_fact UNION ALL "
    "SELECT 'videos_fact', 'views_count', 'int32', count_if(views_count NOT BETWEEN -2147483648 AND 2147483647) FROM videos_fact UNION ALL "
    "SELECT 'videos_fact', 'likes_count', 'int32', count_if(likes_count NOT BETWEEN -2147483648 AND 2147483647) FROM videos_fact UNION ALL "
    "SELECT 'videos_fact', 'comments_count', 'int32', count_if(comments_count NOT BETWEEN -2147483648 AND 2147483647) FROM videos_fact UNION ALL "
    "SELECT 'videos_fact', 'favourite_count', 'int32', count_if(favourite_count NOT BETWEEN -2147483648 AND 2147483647) FROM videos_fact UNION ALL "
    "SELECT 'videos_dim', 'video_id', 'not_null', count_if(video_id IS NULL) FROM videos_dim UNION ALL "
    "SELECT 'videos_dim', 'video_id', 'max_bytes', count_if(octet_length(encode(video_id)) > 11) FROM videos_dim UNION ALL "
    "SELECT 'videos_dim', 'channel_id', 'max_bytes', count_if(octet_length(encode(channel_id)) > 24) FROM videos_dim UNION ALL "
    "SELECT 'videos_dim', 'title', 'max_bytes', count_if(octet_length(encode(title)) > 255) FROM videos_dim UNION ALL "
    "SELECT 'channels_fact', 'channel_id', 'max_bytes', count_if(octet_length(encode(channel_id)) > 24) FROM channels_fact UNION ALL "
    "SELECT 'channels_fact', 'view_count', 'int32', count_if(view_count NOT BETWEEN -2147483648 AND 2147483647) FROM channels_fact UNION ALL "
    "SELECT 'channels_fact', 'subscriber_count', 'int32', count_if(subscriber_count NOT BETWEEN -2147483648 AND 2147483647) FROM channels_fact UNION ALL "
    "SELECT 'channels_fact', 'video_count', 'int32', count_if(video_count NOT BETWEEN -2147483648 AND 2147483647) FROM channels_fact UNION ALL "
    "SELECT 'channels_fact', 'title', 'max_bytes', count_if(octet_length(encode(title)) > 255) FROM channels_fact UNION ALL "
    "SELECT 'channels_dim', 'channel_id', 'not_null', count_if(channel_id IS NULL) FROM channels_dim UNION ALL "
    "SELECT 'channels_dim', 'channel_id', 'max_bytes', count_if(octet_length(encode(channel_id)) > 24) FROM channels_dim UNION ALL "
    "SELECT 'channels_dim', 'channel_title', 'max_bytes', count_if(octet_length(encode(channel_title)) > 255) FROM channels_dim"
)
