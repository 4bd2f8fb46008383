"""Test lossless WARC round trips and error handling on deliberately corrupted archives."""

import gzip
import hashlib
import io
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from contractlake.crosscheck import get_reference_sql
from contractlake.llm import warc
from contractlake.llm.queries import warc_round_trip
from contractlake.llm.warc_format import digest, encode_record, read_records
from contractlake.session import settings
from tests.compare import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.samples import make_df, collect_rows, collect_values

PAGE_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = encode_record(
    {"WARC-Type": "resource", "WARC-Payload-Digest": digest(b"body")}, b"body", 6
)


class ShortReadStream(io.BytesIO):
    def read(self, size: int = -1) -> bytes:
        return super().read(min(size, 3))


def read(archive: bytes, stream_cls: type = io.BytesIO) -> list:
    return list(read_records(stream_cls(archive), max_block_bytes=1 << 20))


def make_modified_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


@pytest.mark.parametrize("stream", [io.BytesIO, ShortReadStream])
def test_returns_payloads_and_offsets_with_full_or_short_reads(stream):
    blocks = [
        b"",
        gzip.decompress(VALID_RECORD),
        VALID_RECORD,
        b"\r\n" * 9,
        bytes(900_000),
        Random(0).randbytes(70_000),
    ]
    members = [encode_record({"WARC-Type": "resource"}, block, 6) for block in blocks]
    records = read(b"".join(members), stream)
    assert [(record.payload, record.error) for record in records] == [
        (b, None) for b in blocks
    ]
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(6)
    ]


def test_reads_records_lazily():
    stream = io.BytesIO(VALID_RECORD * 10_000)
    assert next(read_records(stream, 100)).payload == b"body" and stream.tell() < 20_000


def test_parses_records_from_third_party_writers():
    block = b"HTTP/1.1 200 OK\r\n\r\nhello"
    header = (
        "WARC/1.0\r\nwarc-type:response\r\nNote: folded\r\n line\r\n"
        "CONTENT-TYPE: application/http\r\n"
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'hello').hexdigest()}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    [record] = read(gzip.compress(header.encode() + block + b"\r\n\r\n"))
    assert (record.payload, record.error, record.headers["note"]) == (
        b"hello",
        None,
        "folded line",
    )


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"body", b"bodi", "warc-block-digest does not match"),
        (
            b"Payload-Digest: sha1:",
            b"Payload-Digest: sha1:A",
            "warc-payload-digest does not match",
        ),
        (b"sha1", b"crc", "unknown algorithm"),
        (b"Length: 4", b"Length: 3", "does not end where"),
        (b"Length: 4", b"Length: 5", "does not end where"),
        (b"Length: 4", b"Length: -4", "no valid Content-Length"),
        (b"Length: 4", b"Length: 4000000", "are allowed"),
        (b"WARC/1.1", b"HTTP/1.1", "not a WARC record"),
        (b"\r\n\r\n", b"", "headers do not end"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(old, new, error):
    first, corrupt, last = read(
        VALID_RECORD + make_modified_record(old, new) + VALID_RECORD
    )
    assert error in corrupt.error and corrupt.payload is None
    assert first.payload == last.payload == b"body"


def test_detects_truncation_and_flipped_bytes():
    for offset in range(1, len(VALID_RECORD)):
        assert [
            bool(record.error) for record in read(VALID_RECORD + VALID_RECORD[:offset])
        ] == [False, True]
    for offset in range(10, len(VALID_RECORD)):
        [record] = read(
            VALID_RECORD[:offset]
            + bytes([VALID_RECORD[offset] ^ 0xFF])
            + VALID_RECORD[offset + 1 :]
        )[:1]
        assert record.error


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "WARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "<p>long</p>" * 500_000,
        "one",
    ]
    pages_df = make_df(
        [(n - 3, f"http://a.org/ñ {n}\r\n", text) for n, text in enumerate(texts)],
        PAGE_SCHEMA,
    )
    output_dir = tmp_path / "50% of [the] crawl?"
    archives_df = warc.write_archives(pages_df, str(output_dir), archive_bytes=1000)
    assert (
        sum(collect_values(archives_df, "records")) == len(texts)
        and archives_df.count() > 1
    )

    records_df = warc.read_archives(warc.list_archives(spark, str(output_dir)))
    actual = {
        int(key): rest
        for key, *rest in collect_rows(records_df, "page_key", "url", "payload")
    }
    payloads = [(text or "").encode() for text in texts[:-1]] + [b""]
    assert actual == {
        n - 3: [f"http://a.org/ñ%20{n}%0D%0A", p] for n, p in enumerate(payloads)
    }
    revisits_df = warc.index_records(records_df).filter("record_type = 'revisit'")
    assert collect_rows(revisits_df, "page_key", "refers_to", "payload_bytes") == [
        ("-2", "-3", 0),
        ("8", "0", 3),
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(texts)


def test_handles_null_keys_duplicate_rows_and_small_payloads(tmp_path):
    rows = [(None, None, "page"), (2, "u", "page"), (2, "u", "page"), (3, "", "page")]
    pages_df = make_df([*rows, (4, "u", "x"), (5, "u", "x")], PAGE_SCHEMA).selectExpr(
        "*", "1 content", "2 key"
    )
    archives_df = warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    assert collect_rows(
        warc.index_records(warc.read_archives(archives_df)),
        "page_key",
        "url",
        "refers_to",
    ) == [
        (None, "about:blank", "2"),
        ("2", "u", None),
        ("2", "u", None),
        ("3", "about:blank", "2"),
        ("4", "u", None),
        ("5", "u", None),
    ]


def test_write_spreads_skewed_payload_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BYTES_PER_TASK", 20_000)
    pages_df = spark.range(0, 800, 1, 16).selectExpr(
        "id AS page_id", "'u' AS url", "if(id % 4 = 0, string(id), 'copy') AS html"
    )
    no_aqe_or_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_aqe_or_broadcast_conf):
        archives_df = warc.write_archives(pages_df, str(tmp_path))
    record_counts = collect_values(archives_df, "records")
    assert sum(record_counts) == 800 and max(record_counts) < 300
    index_df = warc.index_records(warc.read_archives(archives_df))
    assert collect_values(index_df, "refers_to") == [None] * 201 + ["1"] * 599


def test_write_is_deterministic_and_rejects_existing_output(tmp_path):
    pages_df = make_df(
        [(n, f"http://a.org/{n}", f"page {n % 7}") for n in range(40)], PAGE_SCHEMA
    )
    for name in ("first", "second"):
        warc.write_archives(
            pages_df, str(tmp_path / name), captured_at=datetime(2024, 1, 1, tzinfo=UTC)
        )
    first, second = (
        {f.name: f.read_bytes() for f in d.iterdir()} for d in tmp_path.iterdir()
    )
    assert first and first == second
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path / "first"))


def test_corrupt_record_raises_in_strict_mode_and_returns_row_otherwise(
    spark, tmp_path: Path
):
    (tmp_path / "a.warc.gz").write_bytes(
        make_modified_record(b"body", b"bodi") + VALID_RECORD
    )
    archives_df = warc.list_archives(spark, str(tmp_path))
    assert collect_values(warc.read_archives(archives_df, strict=False), "payload") == [
        None,
        b"body",
    ]
    with pytest.raises(PySparkException, match="a.warc.gz at byte 0"):
        warc.read_archives(archives_df).collect()


@pytest.mark.parametrize(
    "texts", [None, EDGE_CASE_TEXTS * 2, []], ids=["given", "odd", "empty"]
)
def test_round_trip_matches_reference_sql(spark, folders, tmp_path, texts):
    input_dir = folders["medium"] if texts is None else str(tmp_path)
    if texts is not None:
        make_df(
            [(-n, None, t) for n, t in enumerate(texts)], PAGE_SCHEMA
        ).write.parquet(f"{input_dir}/pages.parquet")
    assert_matches_sql(
        warc_round_trip(spark, input_dir), get_reference_sql(warc_round_trip), input_dir
    )
