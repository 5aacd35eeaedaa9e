"""Read and write directories of Zstandard-compressed web archives (WARC).

Each task streams whole archives directly from or to storage, so only a few records are in memory at a time.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, count
from typing import TypeVar
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwise.functions import skew
from markwise.llm import tasks, warc_format
from markwise.sources import files
from markwise.sources.scratch import Scratch

RECORDS_SCHEMA = (
    "archive string, offset long, record_id string, record_type string, target_uri string, "
    "headers map<string, string>, payload binary, payload_bytes long, payload_digest string, error string"
)

PAGE_ID_HEADER = "WARC-Page-ID"
REFERS_TO_PAGE_HEADER = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 1 << 20
_TYPICAL_HEADER_BYTES = 512

Item = TypeVar("Item")


@dataclass(frozen=True)
class ArchiveConfig:
    """Options for writing archives.

    min_revisit_bytes: minimum payload size for deduplication.
    archive_bytes: compressed size at which a task rolls over to a new archive.
    level: Zstandard compression level.
    """

    min_revisit_bytes: int = 100
    archive_bytes: int = 256 << 20
    level: int = 3


def _take_bytes(items: Iterator[Item], size: Callable[[Item], int]) -> list[Item]:
    """Take items until their total size reaches `tasks.SLICE_BYTES` or the iterator is exhausted."""
    chunk, total_bytes = [], 0
    for item in items:
        chunk.append(item)
        if (total_bytes := total_bytes + size(item)) >= tasks.SLICE_BYTES:
            break
    return chunk


def _record_to_row(archive: str, record: warc_format.Record) -> tuple:
    header_fields = [
        record.headers.get(name)
        for name in ("warc-record-id", "warc-type", "warc-target-uri")
    ]
    payload_fields = [record.payload, record.payload_bytes, record.payload_sha256]
    return (
        archive,
        record.offset,
        *header_fields,
        list(record.headers.items()),
        *payload_fields,
        record.error,
    )


def _read_partition(batches: tasks.Batches) -> Iterator[Iterable]:
    for archive in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        filesystem, path = tasks.resolve_filesystem(archive)
        with filesystem.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            records = warc_format.read_records(stream)
            while chunk := _take_bytes(
                records,
                lambda record: _TYPICAL_HEADER_BYTES + len(record.payload or b""),
            ):
                yield zip(*(_record_to_row(archive, record) for record in chunk))


def read_archives(spark: SparkSession, location: str, strict: bool = True) -> DataFrame:
    """Read archives from a file, directory or glob pattern into a DataFrame with `RECORDS_SCHEMA`.

    Checksums, version, mandatory headers, lengths and digests are validated. An error fails the job if
    `strict` is set, and otherwise produces a row with only `archive`, `offset` and `error`. Empty directories
    and files yield no records. `payload_bytes` and `payload_digest` (hex SHA-256) describe the full
    payload; revisit records have a null `payload` and populate these two columns only if they declare them.
    """
    paths_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
        .select("path")
    )
    records_df = tasks.map_batches(paths_df, _read_partition, RECORDS_SCHEMA)
    if not strict:
        return records_df
    error_message = F.format_string("%s, byte %d: %s", "archive", "offset", "error")
    return records_df.filter(
        F.when(F.col("error").isNull(), True).otherwise(F.raise_error(error_message))
    )


def _deduplicate_payloads(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Null out duplicate payloads and add `original`, the page each duplicate refers to (null for other rows)."""
    scratch = Scratch(pages_df.sparkSession)
    page_ref = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    by_digest = pages_df.filter(F.col("size") >= min_bytes).groupBy("digest")
    duplicates_df = by_digest.agg(
        F.min(page_ref).alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    duplicates_df = scratch.keep(duplicates_df, "copied_payloads")
    hot_keys = skew.HotKeys(duplicates_df, ["digest"], "copies")
    # Small payloads never match, so give them a synthetic join key to avoid skew.
    join_key = F.when(F.col("size") >= min_bytes, F.col("digest")).otherwise(
        F.hex(F.xxhash64("page_id", "url"))
    )
    keyed_df = pages_df.withColumns(
        {"payload_digest": F.col("digest"), "digest": join_key}
    )
    joined_df = skew.join_lookup(
        keyed_df,
        duplicates_df.drop("copies"),
        ["digest"],
        "left",
        spread_by=("page_id", "url"),
        hot=hot_keys,
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    return joined_df.drop("digest").withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )


def _record_id(
    page_id: int | None, url: str | None, digest: str, duplicate_index: int = 0
) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, repr((page_id, url, digest, duplicate_index)))}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _serialize_page(page: dict, duplicate_index: int, date: str) -> bytes:
    original = page["original"]
    digest = page["payload_digest"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], digest, duplicate_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_HEADER: original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = warc_format.serialize_message(
        "HTTP/1.1 200 OK", http_headers, page["payload"] or b""
    )
    return warc_format.serialize_record(headers, block)


def _serialize_pages(batches: tasks.Batches, date: str) -> Iterator[bytes]:
    previous_page, duplicate_index = None, 0
    for batch in batches:
        for row_slice in tasks.slice_by_size(
            batch["size"].to_numpy(), tasks.SLICE_BYTES
        ):
            for page in batch[row_slice].to_pylist():
                previous_page, duplicate_index = page, (
                    duplicate_index + 1 if page == previous_page else 0
                )
                yield _serialize_page(page, duplicate_index, date)


def _write_partition(
    records: Iterator[bytes], output_dir: str, config: ArchiveConfig
) -> Iterator[list]:
    """Write archives to hidden temporary files and rename them, so a task retry overwrites earlier output."""
    filesystem, path = tasks.resolve_filesystem(output_dir)
    for file_index in count():
        if not (samples := _take_bytes(records, len)):
            return
        dictionary_frame, compressor = warc_format.start_archive(samples, config.level)
        temp_path, n_records = f"{path}/.{uuid4().hex}", 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            bytes_written = stream.write(dictionary_frame)
            for record in chain(samples, records):
                bytes_written += stream.write(compressor.compress(record))
                n_records += 1
                if bytes_written >= config.archive_bytes and n_records >= len(samples):
                    break
        filesystem.move(
            temp_path,
            f"{path}/pages-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.zst",
        )
        yield [[n_records]]


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    config: ArchiveConfig = ArchiveConfig(),
) -> int:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new directory and return the record count.

    Among pages with the same payload, the one with the smallest id becomes a response record and the rest
    become revisit records. Rows tied for the smallest id are all responses. A row with a null id is a revisit
    if a duplicate with an id exists, and a response otherwise. A null `html` becomes an empty payload and
    a null `url` becomes `about:blank`. Other columns are ignored, and empty input produces an empty directory.
    """
    output_dir = files.make_new_folder(pages_df.sparkSession, output_dir)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    prepared_df = pages_df.select(
        F.col("page_id").cast("long").alias("page_id"),
        tasks.sanitize_text("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).cast("long").alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    deduplicated_df = _deduplicate_payloads(prepared_df, config.min_revisit_bytes)
    record_counts_df = tasks.map_batches(
        deduplicated_df.sortWithinPartitions("page_id", "url", "payload_digest"),
        lambda batches: _write_partition(
            _serialize_pages(batches, date), output_dir, config
        ),
        "records long",
    )
    return record_counts_df.agg(F.sum("records")).first()[0] or 0
