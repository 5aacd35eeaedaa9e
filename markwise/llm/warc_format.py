"""Read and write WARC 1.1 records following the IIPC "Zstandard Compression for WARC Files" specification.

An archive may begin with a skippable frame containing its compression dictionary. Each record is one frame.
"""

import base64
import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

MAX_RECORD_BYTES = 1 << 30
DICTIONARY_BYTES = 110 << 10

# Magic numbers for skippable frames (the low four bits may vary) and for the dictionary frame.
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_BLANK_LINE = b"\r\n\r\n"


class MalformedArchiveError(ValueError):
    """Raised when an archive does not conform to the format."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record, or a placeholder with `error` set if parsing failed. Header names are lowercase.

    Revisit records have no payload; their size and digest are the values declared for the original payload.
    """

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_sha256: str | None = None
    error: str | None = None


def serialize_message(
    first_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize an HTTP or WARC message, omitting headers whose value is None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete, uncompressed WARC record."""
    return serialize_message(
        _VERSIONS[-1], {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
    )


def start_archive(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Return a dictionary frame and compressor trained on `samples`. With too few samples, no dictionary is used."""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        dictionary = zstandard.train_dictionary(
            size, list(samples), k=min(size, 1024), d=8, steps=1, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    content = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = (
        _DICTIONARY_MAGIC.to_bytes(4, "little")
        + len(content).to_bytes(4, "little")
        + content
    )
    return frame, zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if size > MAX_RECORD_BYTES or len(content := stream.read(size)) < size:
        raise MalformedArchiveError("the archive ends inside a frame")
    return content


def _read_frame(stream: BinaryIO) -> bytes:
    """Read the next frame, using only its block headers to find the end so that corrupt content can be skipped."""
    magic = stream.read(4)
    if not magic:
        return b""
    if int.from_bytes(magic, "little") & ~0xF == _SKIPPABLE_MAGIC:
        size = _read_exactly(stream, 4)
        return magic + size + _read_exactly(stream, int.from_bytes(size, "little"))
    if magic != zstandard.FRAME_HEADER:
        raise MalformedArchiveError("no Zstandard frame begins here")
    descriptor = _read_exactly(stream, 1)
    parts = [
        magic,
        descriptor,
        _read_exactly(stream, zstandard.frame_header_size(magic + descriptor) - 5),
    ]
    is_last = False
    while not is_last:
        parts.append(_read_exactly(stream, 3))
        block_header = int.from_bytes(parts[-1], "little")
        is_last = block_header & 1
        is_rle_block = block_header >> 1 & 3 == 1
        parts.append(_read_exactly(stream, 1 if is_rle_block else block_header >> 3))
    has_checksum = descriptor[0] & 4
    return b"".join([*parts, _read_exactly(stream, 4 if has_checksum else 0)])


def _decompress(frame: bytes, decompressor: zstandard.ZstdDecompressor) -> bytes:
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > MAX_RECORD_BYTES:
            raise MalformedArchiveError(
                f"the frame holds more than {MAX_RECORD_BYTES} bytes"
            )
    return bytes(content)


def _decompressor_for(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = _decompress(dictionary, zstandard.ZstdDecompressor())
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _split_message(content: bytes, strict: bool) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its first line, headers and body, unfolding lines and joining repeated header values."""
    head, _, body = content.partition(_BLANK_LINE)
    first_line, *lines = (
        head.decode("utf-8", "replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if strict and not (name and colon):
            raise MalformedArchiveError("a header line has no name")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return first_line, headers, body


def _parse_content_length(headers: Mapping[str, str]) -> int | None:
    length = headers.get("content-length", "")
    return (
        int(length)
        if length.isascii() and length.isdigit() and len(length) < 19
        else None
    )


def _parse_digest(value: str) -> tuple[str, bytes] | None:
    """Parse a hex or Base32 digest into (algorithm, bytes), or return None if the algorithm is unsupported."""
    algorithm, _, encoded = value.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    encoded = encoded.rstrip("=")
    try:
        if len(encoded) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(encoded)
        return algorithm, base64.b32decode(
            encoded + "=" * (-len(encoded) % 8), casefold=True
        )
    except ValueError as error:
        raise MalformedArchiveError("a digest cannot be read") from error


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    expected = _parse_digest(headers.get(name, ""))
    if expected and hashlib.new(expected[0], content).digest() != expected[1]:
        raise MalformedArchiveError(f"{name} does not match")


def _parse_record(offset: int, content: bytes) -> Record:
    version, headers, body = _split_message(content, strict=True)
    if version not in _VERSIONS:
        raise MalformedArchiveError("the frame does not begin with a WARC version")
    for name in (
        *_MANDATORY_HEADERS,
        *_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise MalformedArchiveError(f"{name} is missing")
    length = _parse_content_length(headers)
    if length is None or body[length:] != _BLANK_LINE:
        raise MalformedArchiveError("content-length does not match the frame")
    payload, http_headers = body[:length], {}
    _check_digest(headers, "warc-block-digest", payload)
    if headers.get("content-type", "").lower().startswith("application/http"):
        _, http_headers, payload = _split_message(payload, strict=False)
    if headers["warc-type"] == "revisit":
        algorithm, digest = _parse_digest(headers.get("warc-payload-digest", "")) or (
            None,
            b"",
        )
        sha256 = digest.hex() if algorithm == "sha256" else None
        return Record(
            offset, headers, None, _parse_content_length(http_headers), sha256
        )
    # Skip validation for truncated or transfer-encoded payloads, whose digest does not describe the stored bytes.
    if "warc-truncated" not in headers and "transfer-encoding" not in http_headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(
        offset, headers, payload, len(payload), hashlib.sha256(payload).hexdigest()
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive, reading one frame at a time.

    A corrupt frame or invalid record yields an error record, and reading resumes at the next frame.
    If the next frame cannot be located, one final error record covers the rest of the archive.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_frame(stream):
            try:
                if frame.startswith(zstandard.FRAME_HEADER):
                    yield _parse_record(offset, _decompress(frame, decompressor))
                elif (
                    offset == 0
                    and int.from_bytes(frame[:4], "little") == _DICTIONARY_MAGIC
                ):
                    decompressor = _decompressor_for(frame[8:])
            except (MalformedArchiveError, zstandard.ZstdError) as error:
                yield Record(offset, error=str(error))
            offset += len(frame)
    except MalformedArchiveError as error:
        yield Record(offset, error=str(error))
