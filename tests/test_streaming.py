"""The checkpointed landing ingest: equal to the batch result, and restartable without loss or repeats."""

from __future__ import annotations

import os

from helpers import bag
from pyspark.sql import functions as F

from channelscope.operators import flatten, keyed
from channelscope.plans import incremental
from channelscope.plans.reports import top_viewed_report
from channelscope.schemas import VIDEO_DIM_COLUMNS, VIDEO_FACT_COLUMNS
from channelscope.sources import landing
from channelscope.streaming.ingest import landing_record_stream, raw_file_stream, read_warehouse_table, start_ingest


def batch_expectation(spark, records):
    parsed = landing.parse_landing(records)
    facts = keyed.keyed_video_fact(flatten.build_video_fact(landing.counted_pages(parsed, "video")))
    channels = keyed.keyed_channel_fact(flatten.build_channel_fact(landing.counted_pages(parsed, "channel")))
    return facts, channels


def split_landing(spark, tables_dir, folder, parts):
    """Landing records split by arrival time into ``parts`` files, oldest first."""
    records = spark.read.parquet(f"{tables_dir}/landing_files.parquet")
    ordered = records.withColumn("part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("landed_at", "path")))
    for i in range(1, parts + 1):
        ordered.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{folder}/staging/part{i}")
    return records


def move_part(folder, i):
    staged = f"{folder}/staging/part{i}"
    name = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(f"{folder}/landing", exist_ok=True)
    os.rename(f"{staged}/{name}", f"{folder}/landing/records-{i}.parquet")


def run(spark, folder, dimensions=False):
    records = landing_record_stream(spark, f"{folder}/landing", max_files_per_trigger=1)
    query = start_ingest(records, f"{folder}/warehouse", f"{folder}/checkpoint", dimensions=dimensions, report=dimensions)
    query.awaitTermination()


def test_stream_equals_batch_and_survives_restart(spark, tables_dir, scratch):
    records = split_landing(spark, tables_dir, scratch, 4)
    move_part(scratch, 1)
    move_part(scratch, 2)
    run(spark, scratch)
    move_part(scratch, 3)
    move_part(scratch, 4)
    run(spark, scratch)
    run(spark, scratch)
    facts, channels = batch_expectation(spark, records)
    assert bag(read_warehouse_table(spark, f"{scratch}/warehouse", "videos_fact").collect()) == bag(facts.collect())
    assert bag(read_warehouse_table(spark, f"{scratch}/warehouse", "channels_fact").collect()) == bag(channels.collect())
    quarantined = spark.read.parquet(f"{scratch}/warehouse/quarantine").select("path", "reason")
    expected = landing.quarantined(landing.parse_landing(records)).select("path", "reason")
    assert bag(quarantined.collect()) == bag(expected.collect())


def test_streaming_report_equals_batch_report(spark, tables_dir, scratch):
    records = split_landing(spark, tables_dir, scratch, 3)
    for i in (1, 2, 3):
        move_part(scratch, i)
    run(spark, scratch, dimensions=True)
    parsed = landing.parse_landing(records)
    videos, channels = landing.counted_pages(parsed, "video"), landing.counted_pages(parsed, "channel")
    expected = top_viewed_report(
        keyed.keyed_video_fact(flatten.build_video_fact(videos)),
        keyed.latest_video_dim(flatten.video_items(videos)),
        keyed.latest_channel_dim(flatten.channel_items(channels)),
    )
    got = spark.read.parquet(f"{scratch}/warehouse/top_viewed_videos")
    assert bag(got.collect()) == bag(expected.collect())


def test_ingest_job_reads_the_tables_folder(spark, small_tables):
    got = incremental.incremental_ingest(spark, small_tables)
    facts, _ = batch_expectation(spark, spark.read.parquet(f"{small_tables}/landing_files.parquet"))
    assert bag(got.collect()) == bag(facts.collect())


def test_raw_file_stream_reads_whole_files(spark, scratch):
    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "RawData"))
    # Made-up landed files, one of them pretty-printed over several lines.
    bodies = {"RawData/a_channel_20261201061247.json": '{\n "items": [\n  {"id": "UCa"}\n ]\n}\n',
              "RawData/README.txt": "not a page\n"}
    for rel, body in bodies.items():
        with open(os.path.join(root, rel), "w", encoding="utf-8") as fh:
            fh.write(body)
    stream = raw_file_stream(spark, root)
    query = stream.writeStream.format("memory").queryName("raw_files_probe").option(
        "checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start()
    query.awaitTermination()
    got = {r["path"]: r["body"] for r in spark.sql("SELECT path, body FROM raw_files_probe").collect()}
    assert got == bodies


def test_upserts_are_idempotent(spark, small_tables, scratch):
    first = incremental.upsert_video_fact(spark, small_tables, scratch).collect()
    incremental.merge_landing_video_facts(spark, small_tables, f"{scratch}/videos_fact")
    again = spark.read.parquet(f"{scratch}/videos_fact").select(*VIDEO_FACT_COLUMNS).collect()
    assert bag(first) == bag(again)
    dim = incremental.upsert_video_dim(spark, small_tables, scratch).collect()
    incremental.merge_landing_video_dim(spark, small_tables, f"{scratch}/videos_dim")
    assert bag(dim) == bag(spark.read.parquet(f"{scratch}/videos_dim").select(*VIDEO_DIM_COLUMNS).collect())
    assert len({r["video_id"] for r in dim}) == len(dim)
