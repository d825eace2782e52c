"""Write pages to compressed WARC archives and read archives in independent byte ranges.

Tasks open the files through `pyarrow.fs`, so archives can be stored on any filesystem it supports.
"""

import base64
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reportdock.llm.rows import join_by_key, sanitise_text
from reportdock.llm.texts import BLOCK_BYTES
from reportdock.llm.warc_records import (
    CorruptArchiveError,
    Record,
    encode_record,
    payload_digest,
    read_records_in_range,
    split_message,
)
from reportdock.operators.joins import join_lookup, present_in, apply_join_hint
from reportdock.sources.folders import materialize, qualify_path

_RECORD_SCHEMA = """path string, offset long, record_type string, record_id string, url string,
    headers map<string, string>, payload binary, payload_bytes long, payload_digest string"""
# The standard WARC profile URI for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 1 << 20
_RANGES_PER_TASK = 16


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compression_level: int = 4,
) -> DataFrame:
    """Write a record per (`page_id`, `url`, `html`) row; return each file's `path` and `length`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes
    a response and the others become revisits of it. Ids are stored in the `Page-ID` and
    `Refers-To-Page-ID` headers. Null html becomes an empty payload and a null url `about:blank`.
    Duplicate rows each get a record of the same type, and a page without an id is never referenced.

    Each task writes one temporary file and renames it on completion. Retries use the same final
    name, so no record is written twice. Files written by other calls are not modified.
    """
    payload = sanitise_text("html").cast("binary")
    payloads = pages.select(
        "page_id", F.col("url").cast("string"), payload.alias("payload")
    )
    payloads = payloads.withColumn("digest", F.unhex(F.sha1("payload")))
    join_key = F.struct("page_id", "digest")
    digests = materialize(
        payloads.where(F.octet_length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = materialize(
        join_lookup(digests, originals, ["digest"], "inner")
        .where("NOT page_id <=> refers_to")
        .select(join_key.alias("key"), "refers_to")
        .distinct()
    )
    records = join_by_key(payloads, join_key, apply_join_hint(revisits), "left")

    crawl_id = uuid.uuid4()
    prefix = f"{qualify_path(pages.sparkSession, folder).rstrip('/')}/{crawl_id.hex}"
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            encode_record(*_build_record(page, crawl_id, date), compression_level)
            for page in _iter_rows(batches)
        )
        if first_member := next(members, None):
            path = f"{prefix}-{TaskContext.get().partitionId():06d}.warc.gz"
            length = _write_file(path, chain([first_member], members))
            yield pa.record_batch({"path": [path], "length": [length]})

    return materialize(records.mapInArrow(write_partition, "path string, length long"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` and `length` of every `.warc.gz` file without opening it."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    uri = F.regexp_replace("_metadata.file_path", "^s3a:", "s3:").alias("path")
    return spark.read.load(folder, "binaryFile", **options).select(uri, "length")


def read_archives(files: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Read the files listed by `path` and `length` into one row per record (one gzip member each).

    Files are split into ranges of `split_bytes`, each returning the records that start in it.
    `payload` is the content block without its HTTP headers. `payload_bytes` and `payload_digest`
    (Base32 SHA-1) are computed from it; a revisit has no payload, so they are taken from its
    headers and describe the original. A corrupt file fails the job rather than dropping records.
    A file listed twice is read once. The task count scales with the input size, so retrying a
    failed task only rereads a few ranges.
    """
    spark_schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    archives = (
        files.select("path", "length")
        .where("length > 0 AND path IS NOT NULL")
        .distinct()
    )
    ranges = archives.select("*", F.explode(start_offsets).alias("start"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for byte_range in _iter_rows(batches):
            for record in _read_range(
                **byte_range, stop=byte_range["start"] + split_bytes
            ):
                rows.append(_record_to_row(byte_range["path"], record))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Range rows are tiny but expensive to process, so Spark must not coalesce partitions by size.
    min_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        min_partitions, total_bytes // (split_bytes * _RANGES_PER_TASK)
    )
    return ranges.repartition(num_partitions, "path", "start").mapInArrow(
        read_partition, spark_schema
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in the `payload` of each revisit in the `read_archives` output by joining on its digest.

    The payload is null if no record matches, e.g. when the original is in an earlier crawl. Only
    revisited payloads are grouped, and they are deduplicated by digest before the join.
    """
    records = materialize(records)
    join_keys = ["payload_digest"]
    originals = records.where("record_type <> 'revisit'")
    revisits = records.where("record_type = 'revisit'").drop("payload")
    payloads = present_in(
        originals.select(*join_keys, "payload"), revisits, join_keys
    ).dropDuplicates(join_keys)
    return originals.unionByName(join_lookup(revisits, payloads, join_keys))


def _build_record(page: dict, crawl_id: uuid.UUID, date: str) -> tuple[dict, bytes]:
    """Build the WARC headers and content block for a page."""
    digest = base64.b32encode(page["digest"]).decode()

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(crawl_id, f'{page_id} {digest}').urn}>"

    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_head = _HTTP_HEAD % len(page["payload"])
    if page["refers_to"] is None:
        return headers, http_head + page["payload"]
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["refers_to"]),
        "Refers-To-Page-ID": page["refers_to"],
    }
    return headers | revisit_headers, http_head


def _record_to_row(path: str, record: Record) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_message(record.block) if is_http else ({}, record.block)
    )
    if headers["warc-type"] == "revisit":
        content_length = http_headers.get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
        digest = headers.get("warc-payload-digest", "").partition("sha1:")[2] or None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "path": path,
        "offset": record.offset,
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _read_range(path: str, length: int, start: int, stop: int) -> Iterator[Record]:
    fs, fs_path = FileSystem.from_uri(path)
    with io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as file:
        try:
            yield from read_records_in_range(file, length, start, stop)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from error


def _write_file(path: str, members: Iterable[bytes]) -> int:
    fs, fs_path = FileSystem.from_uri(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    temp_path = f"{fs_path}.{TaskContext.get().taskAttemptId()}.open"
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        length = sum(map(file.write, members))
    fs.move(temp_path, fs_path)
    return length


def _iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 64
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()
