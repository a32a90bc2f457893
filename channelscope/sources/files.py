"""File formats at the edges: CSV exports and loads, JSON pages, and dated zones.

CSV follows the warehouse's load format: comma-delimited, one header line,
``"`` quoting with doubled inner quotes, NULL as an empty field. Free text
(titles, multi-line descriptions, outer spaces) must survive a round trip,
so writes keep white space and reads allow quoted fields to span lines.
Timestamps are written with all six fraction digits so nothing is truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Exports of other tools leave out the fraction of whole seconds.
NTZ_READ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": NTZ_FORMAT,
    "timestampFormat": JSON_TIME_FORMAT,
}
_WRITE_ONLY = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": ""}
_READ_ONLY = {"multiLine": "true", "mode": "PERMISSIVE", "timestampNTZFormat": NTZ_READ_FORMAT}


def write_csv(df: DataFrame, path: str, header_names: list[str] | None = None, mode: str = "overwrite",
              partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """Write ``df`` as CSV files with a header line under ``path``.

    ``header_names`` renames columns positionally for the header. ``dynamic``
    replaces only the partitions present in ``df``.
    """
    if header_names:
        df = df.toDF(*header_names, *df.columns[len(header_names):])
    writer = df.write.mode(mode).options(**CSV_OPTIONS, **_WRITE_ONLY)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def csv_field(value: Column, kind: str) -> Column:
    """One value as a CSV field.

    NULL is an empty field. Text that is empty, has outer white space or holds a comma,
    quote or line break stands in quotes, with inner quotes doubled.
    """
    text = F.date_format(value, NTZ_FORMAT) if kind == "timestamp_ntz" else value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'[",\r\n]|^\s|\s$|^$'), quoted).otherwise(text), F.lit(""))


def write_export(df: DataFrame, path: str, header_names: list[str]) -> None:
    """Write a table as CSV files for other tools, replacing ``path``.

    Unlike :func:`write_csv`, fields with outer white space are quoted, as tools that
    trim bare fields would change them. Spark's CSV writer has no setting for that, so
    the lines are built here and written as text, in files named ``.txt``. Each file begins
    with the header; one holds nothing else, so that an empty table has it too.
    """
    header = ",".join(header_names)
    line = F.concat_ws(",", *[csv_field(F.col(f"`{name}`"), kind) for name, kind in df.dtypes])
    row_of_file = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    lines = df.select(F.when(row_of_file == 0, F.concat(F.lit(f"{header}\n"), line)).otherwise(line).alias("value"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)
    df.sparkSession.range(1, numPartitions=1).select(F.lit(header).alias("value")).write.mode("append").text(path)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None,
             infer: bool = False) -> DataFrame:
    """Read CSV files with a header line; with ``schema``, columns are taken by position.

    With ``infer``, times written by :func:`write_csv` are recognised as timestamps.
    """
    reader = spark.read.options(**CSV_OPTIONS | _READ_ONLY)
    if infer:
        reader = reader.option("timestampFormat", NTZ_READ_FORMAT)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def counter_text_as_count(text: Column) -> Column:
    """Counter text from a CSV file as BIGINT: ``12`` and ``12.0`` both load as 12.

    Exports made through a float-typed frame write whole counters with a
    ``.0`` fraction; any other fraction or text gives NULL.
    """
    digits = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)(\.0*)?\s*$", 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def counters_as_decimal_text(df: DataFrame, counters: list[str]) -> DataFrame:
    """Counters written the way a float-typed export writes them: ``12`` as ``12.0``."""
    return df.withColumns({c: F.concat(F.col(c).cast("string"), F.lit(".0")) for c in counters})


def write_json_pages(pages: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite") -> None:
    """Write pages as JSON Lines (one page object per line), partitioned, UTF-8, no ASCII escaping.

    Pages are brought together by partition first, so that a partition has few files
    whatever the number of tasks. Pages repeat their field names and most of their text from run
    to run, so the files are compressed with gzip; JSON readers of Spark and other tools take them as they are.
    """
    (
        pages.hint("rebalance", *partition_by).write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("timestampFormat", JSON_TIME_FORMAT)
        .option("compression", "gzip")
        .partitionBy(*partition_by)
        .json(path)
    )


def read_json_pages(spark: SparkSession, path: str, schema: str, base_path: str | None = None) -> DataFrame:
    """Read JSON Lines pages with a fixed schema (fields outside it are ignored)."""
    reader = spark.read.schema(schema).option("timestampFormat", JSON_TIME_FORMAT)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.json(path)
