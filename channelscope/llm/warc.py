"""Web archives with a two-level capture index.

Pages are written as WARC records, one gzip member each, so that any record can be
read by its offset. Of pages with equal payloads one is stored; the others become
revisit records that refer to it.

The index has two levels. Its lines, one per capture, are sorted by the URL with the
host reversed and packed into compressed blocks. A sparse directory holds the first
and last key of each block, in one file for each range of keys. A lookup searches the
directory, reads only the blocks that can hold the URL, and then only the byte ranges of the
records found. Keys are looked up in their order, so each task reads the part of the directory
that its own keys fall into.

Archives and index lie in a folder that all executors reach; files are read and
written by URI, so a shared disk or an object store will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm.common import ready_for_python
from channelscope.session import new_work_dir, stage

BLOCK_LINES = 2000
BATCH_BYTES = 4 << 20
READ_BYTES = 16 << 20
NO_ID = 1 << 64
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
ENTRY = "line string, surt string, file string, offset long, length long"
RECORD = (
    "url string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
)


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path in it."""
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file:///" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def surt(url: str | None) -> str:
    """Sort key of a URL: the host reversed, then port, path and query. ``http://a.org/x`` is ``org,a)/x``."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or ""), parts.port
    except ValueError:  # not a URL: sorted as it is written
        return url or ""
    if not host:
        return url or ""
    host = host.removeprefix("www.")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def record_id(page_id: int | None) -> str:
    """Record id of a page; the page's number can be read from it."""
    return f"<urn:uuid:{uuid.UUID(int=NO_ID if page_id is None else page_id % NO_ID)}>"


def page_of(record: str) -> int | None:
    number = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    return None if number == NO_ID else number - (number >> 63) * NO_ID


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, digest: str, size: int, html: bytes | None, leader: int | None, date: str) -> bytes:
    """One WARC record, compressed; without ``html`` a revisit of the page ``leader``."""
    block = HTTP % size + (html or b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if html is None else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if html is None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_id(leader)}",
        ]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parsed(data: bytes) -> dict:
    """What a record says of its page. The digest of a stored payload is computed anew."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(http.rsplit(b": ", 1)[1])
    if kind == "response" and (sha1_base32(payload), len(payload)) != (digest, size):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "url": fields.get("WARC-Target-URI"), "page_id": page_of(fields["WARC-Record-ID"]), "payload_bytes": size,
        "payload_digest": digest, "record_type": kind,
        "refers_to": page_of(fields["WARC-Refers-To"]) if kind == "revisit" else None,
        "html": payload.decode() if kind == "response" else None,
    }


class Appended:
    """New files in a folder, one after the other, each closed once it holds ``most`` bytes.

    The names go out with the task's result only, so what a lost task left is never read.
    """

    def __init__(self, folder: str, suffix: str, most: int = 1 << 30) -> None:
        self.folder, self.suffix, self.most = folder, suffix, most
        self.uri, self.out, self.size = "", None, 0

    def add(self, data: bytes) -> tuple[str, int]:
        """Write ``data`` and return its file and offset."""
        if self.out is None:
            self.uri, self.size = f"{self.folder}/{uuid.uuid4().hex}{self.suffix}", 0
            system, path = opened(self.uri)
            system.create_dir(path.rsplit("/", 1)[0], recursive=True)
            self.out = system.open_output_stream(path, compression=None)
        place = self.uri, self.size
        self.out.write(data)
        self.size += len(data)
        if self.size >= self.most:
            self.close()
        return place

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None


def schema_of(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in ddl.split(", "))])


def write_archives(pages: DataFrame, folder: str, *, min_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files and return an index line for each record.

    Of equal payloads of at least ``min_bytes``, the page with the largest id is stored.
    A NULL html is an empty payload. Rows that repeat the stored page are stored too.
    """
    ready_for_python(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html).alias("hash"))
    leaders = rows.select("page_id", "hash").groupBy("hash").agg(F.max("page_id").alias("leader"))
    stored = F.col("page_id").eqNullSafe(F.col("leader")) | (F.octet_length("html") < min_bytes)
    rows = rows.join(leaders, "hash").select(
        "page_id", "url", "hash", F.octet_length("html").alias("size"), F.when(stored, F.col("html")).alias("html"), "leader"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = Appended(folder, ".warc.gz")
        for batch in batches:
            lines = []
            for row in batch.to_pylist():
                digest = base64.b32encode(bytes.fromhex(row["hash"])).decode()
                page = None if row["html"] is None else row["html"].encode()
                member = record(row["page_id"], row["url"], digest, row["size"], page, row["leader"], date)
                key, (uri, offset) = surt(row["url"]), archives.add(member)
                line = json.dumps([key, uri, offset, len(member)])
                lines.append({"line": line, "surt": key, "file": uri, "offset": offset, "length": len(member)})
            yield pa.RecordBatch.from_pylist(lines, schema_of(ENTRY))
        archives.close()

    return stage(rows.mapInArrow(write, ENTRY), "captures")


def write_index(captures: DataFrame, folder: str) -> str:
    """Sort the lines into compressed blocks and write the directory of their first and last keys; returns its folder."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, lines, first, last = Appended(folder, ".idx.gz"), [], "", ""

        def entry() -> dict:
            block = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            uri, offset = index.add(block)
            return {"first": first, "last": last, "file": uri, "offset": offset, "length": len(block)}

        for batch in batches:
            entries = []
            for key, line in zip(batch["surt"].to_pylist(), batch["line"].to_pylist()):
                first, last = first if lines else key, key
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    entries.append(entry())
                    lines = []
            yield pa.RecordBatch.from_pylist(entries, schema_of(DIRECTORY))
        if lines:
            yield pa.RecordBatch.from_pylist([entry()], schema_of(DIRECTORY))
        index.close()

    # The place of the record breaks ties, so that one very frequent URL can fill many partitions.
    ordered = captures.repartitionByRange("surt", "file", "offset").sortWithinPartitions("surt", "file", "offset")
    directory = f"{folder}/directory"
    ordered.select("surt", "line").mapInArrow(write, DIRECTORY).write.parquet(directory)
    return directory


DIRECTORY = "first string, last string, file string, offset long, length long"


def directory_files(spark: SparkSession, directory: str) -> list[tuple[str, str, str]]:
    """First key, last key and URI of each file of a directory: one for every task that wrote the index."""
    blocks = spark.read.schema(DIRECTORY).parquet(directory).withColumn("uri", F.col("_metadata.file_path"))
    return [tuple(r) for r in blocks.groupBy("uri").agg(F.min("first"), F.max("last")).select("min(first)", "max(last)", "uri").collect()]


def blocks_for(keys: list[str], uri: str) -> list[dict]:
    """The blocks in one file of the directory that can hold any of the ``keys``, which are in order."""
    system, path = opened(uri)
    blocks = pq.read_table(path, filesystem=system).to_pylist()
    return [b for b in blocks if bisect_left(keys, b["first"]) < bisect_right(keys, b["last"])]


def ranges(rows: list[dict]) -> Iterator[bytes]:
    """The bytes at (file, offset, length) of each row, with each file opened once for neighbouring rows."""
    name, source = None, None
    for row in rows:
        if row["file"] != name:
            if source:
                source.close()
            system, path = opened(name := row["file"])
            source = system.open_input_file(path)
        yield source.read_at(row["length"], row["offset"])
    if source:
        source.close()


def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records at the places found, in batches that end once their pages reach ``BATCH_BYTES``."""
    for batch in batches:
        records, size = [], 0
        for data in ranges(sorted(batch.to_pylist(), key=lambda r: (r["file"], r["offset"]))):
            records.append(parsed(data))
            size += 0 if records[-1]["html"] is None else records[-1]["payload_bytes"]
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema_of(RECORD))
                records, size = [], 0
        yield pa.RecordBatch.from_pylist(records, schema_of(RECORD))


def lookup(urls: DataFrame, directory: str) -> DataFrame:
    """All captures of the URLs in column ``url``, as records read back from the archives.

    Keys are searched in the directory, which gives the blocks that can hold them. Each
    block is read once, by one task, however many URLs fall into it; a URL with very
    many captures lies in many blocks. NULL finds the pages without a URL.
    """

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"surt": pa.array(map(surt, batch["url"].to_pylist()), pa.string())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch["surt"].to_pylist()
            for first, last, uri in files:
                within = asked[bisect_left(asked, first) : bisect_right(asked, last)]
                if within:
                    yield pa.RecordBatch.from_pylist(blocks_for(within, uri), schema_of(DIRECTORY))

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ranges(batch.to_pylist()):
                lines = [json.loads(line) for line in gzip.decompress(block).decode().split("\n")]
                yield pa.RecordBatch.from_pylist([dict(zip(("surt", "file", "offset", "length"), line)) for line in lines], schema_of(FOUND))

    files = directory_files(urls.sparkSession, directory)
    parallel = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = stage(urls.select("url").distinct().mapInArrow(keys_of, "surt string").distinct(), "keys")
    in_order = keys.repartitionByRange("surt").sortWithinPartitions("surt")
    blocks = in_order.mapInArrow(search, DIRECTORY).distinct().repartition(parallel)
    found = blocks.mapInArrow(read_blocks, FOUND).join(keys, "surt", "left_semi")
    # Tasks get stretches of the archives, not numbers of rows: a row is tiny, the page behind it may not be.
    stretch = F.floor(F.col("offset") / READ_BYTES)
    dealt = found.repartition(parallel, "file", stretch).sortWithinPartitions("file", "offset")
    return dealt.mapInArrow(read_records, RECORD)


FOUND = "surt string, file string, offset long, length long"


def archive(pages: DataFrame, **options) -> str:
    """Write archives and index of ``pages`` under the shared folder; returns the index directory for ``lookup``."""
    folder = new_work_dir(pages.sparkSession, "archive")
    return write_index(write_archives(pages, f"{folder}/warc", **options), f"{folder}/index")
