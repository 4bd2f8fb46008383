"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

DOUBLE_CRLF = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcRecord(NamedTuple):
    """A parsed record and its byte `offset` in the archive. Header names are lowercased.

    `payload` is the content block without HTTP headers. `error` is set if the record is invalid.
    """

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format: `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member, adding block digest and length and omitting None values."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([raw_headers, DOUBLE_CRLF, block, DOUBLE_CRLF]),
        compression_level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO, max_block_bytes: int) -> Iterator[WarcRecord]:
    """Stream the records of an archive, keeping only one in memory at a time.

    A record with invalid framing or a digest mismatch is yielded with an error, and reading resumes
    at the next gzip member. If the compressed data is corrupt or truncated, the next member cannot
    be located, so an error record is yielded and reading stops.
    """
    reader = _GzipMemberReader(stream)
    while reader.advance():
        headers: dict[str, str] = {}
        try:
            try:
                headers = _parse_headers(reader.read_head())
                payload = _extract_verified_payload(
                    headers, _read_block(reader, headers, max_block_bytes)
                )
                yield WarcRecord(reader.offset, headers, payload, None)
            except ValueError as error:
                reader.skip_rest()
                yield WarcRecord(reader.offset, headers, None, str(error))
        except (zlib.error, EOFError) as error:
            yield WarcRecord(
                reader.offset, headers, None, f"unreadable from here on: {error}"
            )
            return


class _GzipMemberReader:
    """Sequential reader that lazily decompresses the gzip members of a stream."""

    def __init__(self, stream: BinaryIO):
        self.offset = 0
        self._stream = stream
        self._fetched = 0
        self._compressed = b""

    def advance(self) -> bool:
        """Start the next member, or return False at EOF. The previous one must be consumed."""
        self.offset = self._fetched - len(self._compressed)
        self._inflater, self._plain = zlib.decompressobj(_GZIP_WBITS), bytearray()
        return self._fetch()

    def read(self, size: int) -> bytes:
        """Read up to `size` decompressed bytes from the current member."""
        while len(self._plain) < size and self._inflate():
            pass
        data = bytes(memoryview(self._plain)[:size])
        del self._plain[:size]
        return data

    def read_head(self) -> bytes:
        search_start = 0
        while (end := self._plain.find(DOUBLE_CRLF, search_start)) < 0:
            search_start = max(0, len(self._plain) - len(DOUBLE_CRLF))
            if search_start > _MAX_HEADER_BYTES or not self._inflate():
                raise ValueError("the headers do not end")
        return self.read(end + len(DOUBLE_CRLF))[:end]

    def skip_rest(self) -> None:
        while self._inflate():
            self._plain.clear()

    def _fetch(self) -> bool:
        if not self._compressed:
            self._compressed = self._stream.read(_CHUNK_BYTES)
            self._fetched += len(self._compressed)
        return bool(self._compressed)

    def _inflate(self) -> bool:
        inflater = self._inflater
        if inflater.eof:
            return False
        if not self._fetch():
            raise EOFError("the archive ends within a record")
        self._plain += inflater.decompress(self._compressed, 4 * _CHUNK_BYTES)
        self._compressed = (
            inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        )
        return True


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _read_block(
    reader: _GzipMemberReader, headers: dict[str, str], max_bytes: int
) -> bytes:
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise ValueError("no valid Content-Length")
    if int(length) > max_bytes:
        raise ValueError(f"the block has {length} bytes, and {max_bytes} are allowed")
    block = reader.read(int(length))
    # Request one extra byte to reach the end of the member, which triggers zlib's CRC check.
    if reader.read(len(DOUBLE_CRLF) + 1) != DOUBLE_CRLF:
        raise ValueError("the member does not end where Content-Length says")
    return block


def _extract_verified_payload(headers: dict[str, str], block: bytes) -> bytes:
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(DOUBLE_CRLF)[2] if is_http else block
    _verify(headers, "warc-block-digest", block)
    # Revisit and segmented records lack the full payload, so its digest cannot be verified.
    if headers.get("warc-type") != "revisit" and "warc-segment-number" not in headers:
        _verify(headers, "warc-payload-digest", payload)
    return payload


def _verify(headers: dict[str, str], header_name: str, data: bytes) -> None:
    if header_name not in headers:
        return
    label, _, expected = headers[header_name].lower().partition(":")
    if (algorithm := label.replace("-", "")) not in _DIGEST_ALGORITHMS:
        raise ValueError(f"{header_name} uses the unknown algorithm {label}")
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().lower().rstrip("=")
    if expected.rstrip("=") not in (actual_base32, actual.hex()):
        raise ValueError(f"{header_name} does not match")
