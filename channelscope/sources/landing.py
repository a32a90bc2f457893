"""The landing folder: raw files as they arrived, routed, checked and parsed.

A landing record is ``(path, landed_at, body)``. Files are routed by the
anchored suffix of their base name, checked, and parsed with the fixed page
schemas in the same pass. A file that cannot be ingested is never dropped
silently: it gets the first failing reason, in this order,

* ``unrouted``     - the name is neither a video page nor a channel page;
* ``bad_stamp``    - the name's 14 digits are no real ``yyyyMMddHHmmss`` time;
* ``empty``        - the body is empty or only white space;
* ``invalid_json`` - the body is not exactly one complete JSON object
  (truncated text, a bare array, or trailing content after the object).

Everything here is a Column expression over the records, so the same code
serves a batch read of the folder and each micro-batch of a stream.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.functions.names import page_entity, page_handle, page_number, route_stamp
from channelscope.functions.stamps import run_stamp, stamp_time

SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def raw_records(files: DataFrame, folder: str) -> DataFrame:
    """Landing records of whole text files read from ``folder``: path within it, time of arrival, text."""
    root = re.sub(SCHEME, "", folder).strip("/")
    # File paths come percent-encoded; a plus sign stands for itself.
    encoded = F.regexp_replace(F.regexp_replace(F.col("_metadata.file_path"), SCHEME, ""), r"\+", "%2B")
    return files.select(
        F.regexp_replace(F.url_decode(encoded), "^/*" + re.escape(root) + "/+", "").alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, ``landed_at`` and ``uri`` of the files under ``folder`` that Spark's readers pass over.

    These are the files whose name, or a folder on the way to them, begins with ``.`` or ``_``.
    The storage system picks them out of its listings, one level of folders at a time.
    """
    storage, places = spark._jvm.org.apache.hadoop.fs, []
    system = storage.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    root = system.getFileStatus(storage.Path(folder)).getPath().toUri().getPath().rstrip("/")
    level = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder.rstrip("/")) + "/*"
    while system.globStatus(storage.Path(level)):
        for status in system.globStatus(storage.Path(level), storage.GlobFilter("[._]*")):
            files = system.listFiles(status.getPath(), True)
            while files.hasNext():
                file = files.next()
                uri = file.getPath().toUri()
                places.append((uri.getPath()[len(root) + 1 :], file.getModificationTime(), uri.toString()))
        level += "/*"
    found = spark.createDataFrame(sorted(set(places)), "path STRING, millis BIGINT, uri STRING")
    return found.select("path", F.timestamp_millis("millis").alias("landed_at"), "uri")


def with_bodies(files: DataFrame) -> DataFrame:
    """Landing records of files given by ``uri``, each read by the task that has its row."""

    def read(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSystem

        for batch in batches:
            bodies = []
            for uri in batch["uri"].to_pylist():
                store, path = FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
                with store.open_input_stream(path) as file:
                    bodies.append(file.read().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch["path"], batch["landed_at"], pa.array(bodies, pa.string())], ["path", "landed_at", "body"])

    return files.mapInArrow(read, "path STRING, landed_at TIMESTAMP, body STRING")


def read_raw_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Landing records of all raw files anywhere under ``folder``, one per file.

    Spark's text reader passes over files whose name or folder begins with ``.`` or ``_``. Pages
    among them, such as those of a handle ``_name``, are read one by one; others keep a NULL body.
    """
    visible = raw_records(spark.read.text(folder, wholetext=True, recursiveFileLookup=True), folder)
    hidden = hidden_files(spark, folder)
    is_page = page_entity("path").isNotNull()
    if hidden.isEmpty():
        return visible
    pages, others = hidden.where(is_page), hidden.where(~is_page).select("path", "landed_at", F.lit(None).cast("string").alias("body"))
    return visible.unionByName(others) if pages.isEmpty() else visible.unionByName(others).unionByName(with_bodies(pages))


def one_json_object(body: Column) -> Column:
    """Whether the text is exactly one complete JSON object.

    The text is wrapped in ``[...]`` and in ``{"b":...}``. It is one object if it
    begins with ``{``, the array has one element and the object has one key. The
    parser stops at the closing bracket it was given, so text that closes one of
    the two early, such as a stray ``]``, is noticed by the other.
    """
    as_element = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    as_value = F.size(F.json_object_keys(F.concat(F.lit('{"b":'), body, F.lit("}")))) == 1
    return F.coalesce(body.rlike(r"^\s*\{") & as_element & as_value, F.lit(False))


def is_blank(body: Column) -> Column:
    return F.coalesce(body.rlike(r"^\s*$"), F.lit(True))


def route(records: DataFrame) -> DataFrame:
    """Add ``entity``, ``handle``, ``page_no`` and ``stamp`` from each path.

    Only the anchored suffix of the base name decides; the stamp is not
    validated here.
    """
    path = F.col("path")
    return records.withColumns(
        {
            "entity": page_entity(path),
            "handle": page_handle(path),
            "page_no": page_number(path),
            "stamp": route_stamp(path),
        }
    )


def failure_reason(entity: Column, stamp: Column, body: Column) -> Column:
    """The first reason a landed file cannot be ingested, or NULL when it can."""
    return (
        F.when(entity.isNull(), F.lit("unrouted"))
        .when(stamp_time(stamp).isNull(), F.lit("bad_stamp"))
        .when(is_blank(body), F.lit("empty"))
        .when(~one_json_object(body), F.lit("invalid_json"))
    )


def parse_landing(records: DataFrame) -> DataFrame:
    """Route, check and parse landing records in one pass.

    Returns the records with ``entity``, ``handle``, ``page_no``, ``stamp``,
    ``datetime`` (the run time), ``reason`` (NULL for files that are ingested)
    and the parsed page of counted files in ``video_page`` or ``channel_page``.
    """
    routed = route(records)
    reason = failure_reason(F.col("entity"), F.col("stamp"), F.col("body"))
    counted = reason.isNull()
    return routed.withColumn("reason", reason).withColumns(
        {
            "datetime": stamp_time(F.col("stamp")),
            "video_page": F.when(
                counted & (F.col("entity") == "video"), F.from_json(F.col("body"), schemas.VIDEO_PAGE)
            ),
            "channel_page": F.when(
                counted & (F.col("entity") == "channel"), F.from_json(F.col("body"), schemas.CHANNEL_PAGE)
            ),
        }
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """The files set aside, with the reason: ``path``, ``landed_at``, ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "landed_at", "reason")


def counted_pages(parsed: DataFrame, entity: str) -> DataFrame:
    """Ingested pages of one entity, shaped like the archived page tables.

    Columns: ``path``, ``landed_at``, ``datetime``, ``kind``, ``etag``, ``items``.
    """
    page = F.col(f"{entity}_page")
    return parsed.where(F.col("reason").isNull() & (F.col("entity") == entity)).select(
        "path", "landed_at", "datetime", page["kind"].alias("kind"), page["etag"].alias("etag"),
        page["items"].alias("items"),
    )


def inspect_pages(records: DataFrame, entity: str) -> DataFrame:
    """Report each landed page file of one entity as parsed or corrupt.

    Considers files whose name routes to ``entity`` (stamps are not validated).
    ``is_corrupt`` is true when the body is empty or not one complete JSON
    object; ``item_count`` is the number of items (0 when absent or empty),
    NULL when corrupt.
    """
    schema = schemas.VIDEO_PAGE if entity == "video" else schemas.CHANNEL_PAGE
    body = F.col("body")
    corrupt = is_blank(body) | ~one_json_object(body)
    items = F.from_json(body, schema)["items"]
    return (
        records.where(page_entity(F.col("path")) == entity)
        .select(
            "path",
            corrupt.alias("is_corrupt"),
            F.when(~corrupt, F.coalesce(F.array_size(items), F.lit(0))).cast("int").alias("item_count"),
        )
    )


def extract_stamps(records: DataFrame) -> DataFrame:
    """``path`` and ``stamp``: the 14 digits ending the base name before ``.json``."""
    return records.select("path", run_stamp(F.col("path")).alias("stamp"))
