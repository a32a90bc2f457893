"""Session settings the jobs rely on, and the shared folder they write into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Run stamps are naive UTC wall times and ``TIMESTAMP`` outputs are meant as
    UTC instants, so every job states its zone instead of inheriting the
    machine's.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that must write (exports, published zones, merged tables, stream
    checkpoints) put their output under this folder, which every executor can
    reach. The setting is read from the session; a missing setting is an error
    rather than a silent fall-back to a machine-local folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/channelscope/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared root and read it back.

    For operators that read their input more than once: without it every
    reference recomputes the whole input plan. The written table also cuts the
    lineage, so a lost executor costs a re-read, not a recomputation.

    Results may read the table as long as the session lives. Its folder, which this
    call made, is removed when the application ends.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
