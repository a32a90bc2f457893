"""Tables of changes that streams write: one partition per micro-batch.

A batch that runs again after a failure replaces its own partition, so a restart neither
loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelscope.sources import warehouse

BATCH = "batch_id"


def page_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An archived page table as a stream; files added to it are taken in order of arrival."""
    # As a glob, the table is found whether it is one file or a folder of files.
    files = f"{tables_dir.rstrip('/')}/{name}.parque[t]"
    reader = spark.readStream.schema(spark.read.parquet(files).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(files)


def start_changes(rows: DataFrame, table_dir: str, checkpoint_dir: str, mode: str = "append") -> StreamingQuery:
    """Write what a stream has for each batch to ``table_dir``, until all that has landed so far is taken."""

    def write(batch: DataFrame, batch_id: int) -> None:
        partition = batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
        partition.option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(table_dir)

    writer = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start()


def read_changes(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All changes written so far; none before the first batch."""
    schema = f"{schema}, {BATCH} BIGINT"
    found = warehouse.read_if_exists(spark, table_dir, schema)
    return spark.createDataFrame([], schema) if found is None else found
