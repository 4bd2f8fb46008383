"""WARC source and sink in which each task streams its own `.warc.gz` files.

Executors open the files through `pyarrow.fs`, so the folder can be on a mounted file system, HDFS,
S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, octet_length, sha2, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from contractlake.functions.columns import column, build_struct
from contractlake.llm.batches import SLICE_BYTES, limit_arrow_batch_size, as_utf8_text
from contractlake.llm.warc_format import WarcRecord, digest, encode_record, read_records
from contractlake.operators.skew import BYTES_PER_TASK, LOAD_COLUMN, join_salted
from contractlake.sources.files import Location
from contractlake.sources.scratch import materialize

_RECORD_SCHEMA = """
    archive string, offset long, record_type string, record_id string, refers_to_record string,
    page_key string, url string, date string, payload_digest string, payload_bytes long,
    payload binary, error string
"""
# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 1 << 20
# Approximate size of a record, excluding its payload.
_HEADER_BYTES = 500


def write_archives(
    pages_df: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per page to an empty folder; return each `archive` and its `records` count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest key (nulls
    last) is written as a response, and the rest as revisit records without a payload. Rows with the
    same key and payload are all written, with the same record type. Null HTML becomes an empty
    payload, a null or empty URL becomes `about:blank`, and whitespace in a URL is percent-encoded.
    Other columns are ignored. Empty input produces no archives.

    Writes are idempotent: a file is moved to its final name only once complete, and a retried task
    writes the same files under the same names, so executor loss cannot drop or duplicate records.
    """
    target = Location(pages_df.sparkSession, folder)
    if next(target.children(), None):
        raise FileExistsError(f"{folder} is not empty")
    limit_arrow_batch_size(pages_df.sparkSession)
    root = target.uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        members = (
            _member(*(value.as_py() for value in row), date, compression_level)
            for row in rows
        )
        for archive, record_count in _write_files(members, root, archive_bytes):
            yield pa.record_batch({"archive": [archive], "records": [record_count]})

    normalized_df = pages_df.select(
        column(key).alias("key"),
        as_utf8_text(url).alias("url"),
        as_utf8_text(html).alias("html"),
    )
    records_df = (
        _mark_duplicate_payloads(normalized_df, min_revisit_bytes)
        .sortWithinPartitions("key", "url", "content")
        .select(
            col("key").cast("string"),
            "url",
            col("html").cast("binary"),
            col("original.key").cast("string").alias("original_key"),
            col("original.url").alias("original_url"),
        )
    )
    return materialize(
        records_df.mapInArrow(write_partition, "archive string, records long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's `.warc.gz` files, one row each with its URI in `archive`."""
    files_df = spark.read.load(
        Location(spark, folder).pattern,
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    return files_df.select(col("path").alias("archive"))


def read_archives(
    archives_df: DataFrame,
    with_payload: bool = True,
    strict: bool = True,
    max_block_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the files in the `archive` column as one row per record, verifying framing and digests.

    `payload` and `payload_bytes` describe the record's own payload, which is empty for a revisit.
    If `with_payload` is false, only the size is returned. `page_key` is the key stored by
    `write_archives`, as a string. A corrupt record, or one larger than `max_block_bytes`, fails the
    job if `strict` is set; otherwise it is returned with a message in `error`. Empty files and
    empty input produce no rows.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_file(archive: str) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(archive)
        rows, buffered_bytes = [], 0
        with filesystem.open_input_stream(path, None, _BUFFER_BYTES) as stream:
            for record in read_records(stream, max_block_bytes):
                if strict and record.error:
                    raise ValueError(
                        f"{archive} at byte {record.offset}: {record.error}"
                    )
                rows.append(_row(archive, record, with_payload))
                buffered_bytes += sum(
                    len(v) for v in rows[-1].values() if isinstance(v, (str, bytes))
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                yield from read_file(archive)

    files_df = archives_df.select("archive").dropna()
    return files_df.repartitionByRange(max(1, files_df.count()), "archive").mapInArrow(
        read_partition, schema
    )


def index_records(records: DataFrame) -> DataFrame:
    """Build a record index without payloads, resolving each revisit to its original record.

    A revisit gets the original's `payload_bytes`, and its `page_key` as `refers_to`. Both are null
    if the original is missing from the input.
    """
    index_df = materialize(records.drop("payload"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    original_id = when(is_revisit, col("refers_to_record")).otherwise(col("record_id"))
    originals_df = materialize(
        index_df.groupBy(original_id.alias("refers_to_record"))
        .agg(
            F.min(when(~is_revisit, col("page_key"))).alias("refers_to"),
            F.min(when(~is_revisit, col("payload_bytes"))).alias("payload_bytes"),
            count_if(is_revisit).alias(LOAD_COLUMN),
        )
        .where(col(LOAD_COLUMN) > 0)
    )
    revisits_df = index_df.where(is_revisit).drop("payload_bytes")
    return index_df.where(~is_revisit).unionByName(
        join_salted(revisits_df, originals_df, ["refers_to_record"], "left"),
        allowMissingColumns=True,
    )


def _mark_duplicate_payloads(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Add `original`: the key and URL of the page a row duplicates, or null if there is none."""
    pages_df = pages_df.withColumn("content", unhex(sha2("html", 256)))
    page_ref = build_struct(unnamed=col("key").isNull(), key=col("key"), url=col("url"))
    total_bytes = F.sum(octet_length("html").cast("long") + _HEADER_BYTES).alias(
        LOAD_COLUMN
    )
    duplicates_df = materialize(
        pages_df.where(octet_length("html") >= min_bytes)
        .groupBy("content")
        .agg(
            F.min(page_ref).alias("original"), F.count("*").alias("copies"), total_bytes
        )
        .where("copies > 1")
    )
    is_duplicate = ~col("key").eqNullSafe(col("original.key"))
    joined_df = join_salted(
        pages_df, duplicates_df, ["content"], "left", BYTES_PER_TASK
    )
    return joined_df.withColumn("original", when(is_duplicate, col("original")))


def _member(
    key: str | None,
    url: str,
    payload: bytes,
    original_key: str | None,
    original_url: str | None,
    date: str,
    compression_level: int,
) -> bytes:
    payload_digest = digest(payload)

    def build_record_id(key: str | None, url: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {key} {payload_digest}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(key, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_uri(url),
        "WARC-Payload-Digest": payload_digest,
        "Page-Key": key and quote(key),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEADER_TEMPLATE % len(payload)
    if original_key is None:
        return encode_record(headers, http_headers + payload, compression_level)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original_key, original_url),
        "WARC-Refers-To-Target-URI": _escape_header_uri(original_url),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers | revisit_headers, http_headers, compression_level)


def _escape_header_uri(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url) or "about:blank"


def _write_files(
    members: Iterator[bytes], root: str, size: int
) -> Iterator[tuple[str, int]]:
    """Write files that roll over at about `size` bytes; yield each file's URI and record count."""
    context = TaskContext.get()
    filesystem, folder = _resolve_filesystem(root)
    for file_index in count():
        if (member := next(members, None)) is None:
            return
        filename = f"part-{context.partitionId():05d}-{file_index:03d}.warc.gz"
        temp_path = f"{folder}/.{filename}.{context.taskAttemptId()}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            record_count, bytes_written = 1, stream.write(member)
            while bytes_written < size and (member := next(members, None)):
                record_count, bytes_written = (
                    record_count + 1,
                    bytes_written + stream.write(member),
                )
        filesystem.move(temp_path, f"{folder}/{filename}")
        yield f"{root}/{filename}", record_count


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped URI, as printed by Hadoop, to a PyArrow file system and path."""
    parts = urlsplit(quote(uri, safe="/:@"))
    scheme = {"": "file", "s3a": "s3"}.get(parts.scheme, parts.scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{parts.netloc}{parts.path}")


def _row(archive: str, record: WarcRecord, with_payload: bool) -> dict[str, object]:
    headers = record.headers
    return {
        "archive": archive,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_key": unquote(headers["page-key"]) if "page-key" in headers else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": None if record.payload is None else len(record.payload),
        "payload": record.payload if with_payload else None,
        "error": record.error,
    }
