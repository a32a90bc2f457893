"""Keyed Parquet tables that accept merges: insert new keys, keep the winning row of old ones.

Without a transactional table format, a merge rewrites what it touches:

* fact tables are partitioned by ``snapshot_date``; a merge reads the dates present
  in the incoming rows (a semi-join that prunes partitions) and the rows without a
  date, combines old and new rows per key, and replaces exactly those partitions;
* dimension tables keep one latest row per id and are rewritten whole.

The combined rows are first written to a pending copy beside the table, and only
when that is complete is the table replaced from it. If the replacement breaks off,
readers take the pending copy of a table that is gone, and the next merge finishes
the replacement before it starts. The rule that picks the winning row is a maximum,
so merging the same rows again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.operators.keyed import greatest_per_key

PARTITION = "snapshot_date"


def _exists(spark: SparkSession, path: str) -> bool:
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)


def _pending(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}_pending"


def _unfinished(spark: SparkSession, table_dir: str) -> bool:
    """Whether a complete pending copy has not fully replaced its part of the table."""
    pending = _pending(table_dir)
    return _exists(spark, f"{pending}/_SUCCESS") and not _exists(spark, f"{pending}/_APPLIED")


def _apply(spark: SparkSession, table_dir: str, schema: str, partition: str | None) -> None:
    """Replace the table, or the partitions present, by the pending copy; may be repeated."""
    pending = _pending(table_dir)
    rows = spark.read.schema(schema).parquet(pending)
    if partition:
        rows = rows.hint("rebalance", partition)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(table_dir)
    else:
        rows.write.mode("overwrite").parquet(table_dir)
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{pending}/_APPLIED")
    done.getFileSystem(spark._jsc.hadoopConfiguration()).create(done).close()


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path`` with ``schema``, or None when nothing was written there yet.

    If a replacement of the whole table broke off, its complete pending copy is read.
    """
    if not _exists(spark, f"{path}/_SUCCESS") and _unfinished(spark, path):
        path = _pending(path)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def merge_keyed_partitions(
    spark: SparkSession,
    table_dir: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    schema: str,
) -> None:
    """Merge ``rows`` into a fact table partitioned by the date of ``datetime``.

    Per key the row with the greatest ``order`` columns wins (NULL lowest).
    ``schema`` is the table's column DDL without the partition column.
    """
    columns = [*keys, *order]
    dated = f"{schema}, {PARTITION} DATE"
    if _unfinished(spark, table_dir):
        _apply(spark, table_dir, dated, PARTITION)
    incoming = greatest_per_key(rows, keys, order).withColumn(PARTITION, F.to_date("datetime"))
    existing = read_if_exists(spark, table_dir, dated)
    if existing is not None:
        touched = incoming.select(F.col(PARTITION).alias("_touched")).distinct()
        old = existing.join(touched, existing[PARTITION] == touched["_touched"], "left_semi")
        old = old.unionByName(existing.where(F.col(PARTITION).isNull()))
        incoming = greatest_per_key(old.select(*columns, PARTITION).unionByName(incoming.select(*columns, PARTITION)),
                                    keys, [*order, PARTITION])
    incoming.select(*columns, PARTITION).write.mode("overwrite").parquet(_pending(table_dir))
    _apply(spark, table_dir, dated, PARTITION)


def merge_latest_rows(
    spark: SparkSession,
    table_dir: str,
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    schema: str,
) -> None:
    """Merge ``rows`` into a table of one latest row per ``key``.

    ``order`` starts with ``datetime``: a newer snapshot wins, then the
    tie-break columns. The table keeps ``datetime`` so later merges can compare.
    """
    if _unfinished(spark, table_dir):
        _apply(spark, table_dir, schema, None)
    incoming = greatest_per_key(rows, [key], order)
    existing = read_if_exists(spark, table_dir, schema)
    if existing is not None:
        incoming = greatest_per_key(existing.select(key, *order).unionByName(incoming), [key], order)
    incoming.write.mode("overwrite").parquet(_pending(table_dir))
    _apply(spark, table_dir, schema, None)


def create_star_schema(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the namespace and the four typed star tables if they do not exist.

    Tables are Parquet under ``location``; facts are partitioned by snapshot
    date. Parquet tables accept no NOT NULL or key constraints, so those rules
    are checked by the ``check_*`` jobs instead. Returns the table names.
    """
    from channelscope import schemas

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    tables = {
        "channels_dim": (schemas.CHANNELS_DIM, None),
        "channels_fact": (f"{schemas.CHANNELS_FACT}, {PARTITION} DATE", PARTITION),
        "videos_dim": (schemas.VIDEOS_DIM, None),
        "videos_fact": (f"{schemas.VIDEOS_FACT}, {PARTITION} DATE", PARTITION),
    }
    for name, (ddl, partition) in tables.items():
        partitioned = f" PARTITIONED BY ({partition})" if partition else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({ddl}) USING parquet{partitioned} "
            f"LOCATION '{location}/{name}'"
        )
    return [f"{database}.{name}" for name in tables]


def delete_rows(
    spark: SparkSession, table_dir: str, schema: str, key: str, gone: DataFrame, partition: str | None = None
) -> None:
    """Delete the rows of a table whose ``key`` is in the one column of ``gone``; rows with a NULL key stay.

    ``schema`` names all columns. With ``partition``, only partitions that hold such rows are replaced.
    """
    if _unfinished(spark, table_dir):
        _apply(spark, table_dir, schema, partition)
    table, keys = spark.read.schema(schema).parquet(table_dir), gone.toDF("_gone")
    hit = table.join(keys, table[key] == keys["_gone"], "left_semi")
    if partition:
        # One row per date at most.
        touched = [r[0] for r in hit.select(partition).distinct().collect()]
        dates = [d for d in touched if d is not None]
        table = table.where(F.col(partition).isin(dates) | (F.col(partition).isNull() & F.lit(None in touched)))
    elif hit.isEmpty():
        return
    kept = table.join(keys, table[key] == keys["_gone"], "left_anti")
    kept.write.mode("overwrite").parquet(_pending(table_dir))
    _apply(spark, table_dir, schema, partition)
    if partition:
        # A date that lost all its rows is not in the pending copy, so it is replaced by nothing here.
        left = {r[0] for r in spark.read.schema(schema).parquet(_pending(table_dir)).select(partition).distinct().collect()}
        for day in set(touched) - left:
            name = "__HIVE_DEFAULT_PARTITION__" if day is None else day
            kept.where("false").drop(partition).write.mode("overwrite").parquet(f"{table_dir}/{partition}={name}")
