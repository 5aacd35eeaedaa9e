import base64
import hashlib
import io

import pytest
import zstandard

from markwise.llm import queries, tasks, warc, warc_format
from tests.llm.samples import database, make_prose, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    data_folder,
    make_df,
    school_year_datetime,
    collect_tuples,
)

PAGE_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-01-01",
    "WARC-Target-URI": "urn:test:page",
}


def _read_records(archive: bytes) -> list[warc_format.Record]:
    return list(warc_format.read_records(io.BytesIO(archive)))


def _make_skippable_frame(magic: int, content: bytes) -> bytes:
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def test_archived_pages_match_reference_sql(spark):
    folder = data_folder("sf0.01")
    expected = database(folder).sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, folder), expected)


@pytest.mark.parametrize("large", [False, True])
def test_edge_case_pages_match_reference_sql(spark, tmp_path, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    # Synthetic pages, including a URL and a payload that mimic WARC syntax.
    rows = [
        (key, f"https://example.org/{key}", "c" * 100)
        for key in (5, 5, 6, 6, None, *range(20, 40))
    ]
    rows += [
        (1, None, None),
        (2, "", ""),
        (3, "u", "s" * 99),
        (4, "u", "s" * 99),
        (None, None, "n" * 100),
    ] * 2
    rows += [
        (7, "https://example.org/é\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (8, "u", make_prose(1, 400_000)),
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, rows),
        "digest",
        "size",
        "payload",
        "original",
        "shard",
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    expected = database(str(tmp_path)).sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_round_trip_across_multiple_archives_with_zstd_dictionaries(spark, tmp_path):
    rows = [
        (key, f"https://example.org/{key}", make_prose(key % 400, 1_500))
        for key in range(420)
    ]
    assert sum(len(html) for _, _, html in rows) > 1.5 * tasks.SLICE_BYTES
    folder = tmp_path / "my archives"
    pages = make_df(spark, PAGE_SCHEMA, rows + rows[:1]).coalesce(1)
    assert (
        warc.write_archives(
            pages,
            str(folder),
            school_year_datetime(1, 1),
            warc.ArchiveConfig(archive_bytes=1),
        )
        == 421
    )
    archives = list(folder.glob("*.warc.zst"))
    assert len(archives) > 1 and all(
        path.read_bytes().startswith(b"\x5d\x2a\x4d\x18") for path in archives
    )

    records = warc.read_archives(spark, str(folder)).collect()
    payloads = {record.record_id: record.payload for record in records}
    assert len(payloads) == 421
    restored = {
        (r.target_uri, payloads[r.headers.get("warc-refers-to", r.record_id)].decode())
        for r in records
    }
    assert restored == {row[1:] for row in rows}
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(folder), school_year_datetime(1, 1))


@pytest.mark.parametrize("pack_dictionary", [bytes, zstandard.compress])
def test_reads_third_party_archive(pack_dictionary):
    blocks = [make_prose(seed, 100).encode() for seed in range(100)] + [
        b"",
        b"z" * 400_000,
    ]
    dictionary = zstandard.train_dictionary(4096, blocks[:100])
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    archive = _make_skippable_frame(
        0x184D2A5D, pack_dictionary(dictionary.as_bytes())
    ) + _make_skippable_frame(0x184D2A50, b"extension")
    for block in blocks:
        digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
        headers = HEADERS | {
            "WARC-Block-Digest": f"sha1:{digest}",
            "Note": "folded\r\n line",
        }
        archive += compressor.compress(warc_format.serialize_record(headers, block))
    records = _read_records(archive)
    assert [record.payload for record in records] == blocks
    assert records[0].headers["note"] == "folded line"


# Inputs for the deliberately corrupted records below.
VALID_RECORD = warc_format.serialize_record(HEADERS, b"hello")
WRONG_DIGEST = {"WARC-Payload-Digest": "md5:" + "0" * 32}
ZSTD_FRAME = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (zstandard.compress(VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9")), "version"),
        (
            zstandard.compress(VALID_RECORD.replace(b"WARC-Date", b"Date")),
            "warc-date is missing",
        ),
        (
            zstandard.compress(VALID_RECORD.replace(b"WARC-Date:", b"WARC-Date")),
            "no name",
        ),
        (
            zstandard.compress(VALID_RECORD.replace(b"Length: 5", b"Length: 4")),
            "content-length",
        ),
        (
            zstandard.compress(VALID_RECORD.replace(b"Length: 5", b"Length: -5")),
            "content-length",
        ),
        (zstandard.compress(VALID_RECORD + VALID_RECORD), "content-length"),
        (
            zstandard.compress(
                warc_format.serialize_record(HEADERS | WRONG_DIGEST, b"")
            ),
            "digest",
        ),
        (ZSTD_FRAME[:-1] + bytes([ZSTD_FRAME[-1] ^ 1]), "checksum"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(damaged, complaint):
    first, corrupt, last = _read_records(ZSTD_FRAME + damaged + ZSTD_FRAME)
    assert first.payload == last.payload == b"hello"
    assert corrupt.offset == len(ZSTD_FRAME) and complaint in corrupt.error


def test_truncated_and_non_warc_files_raise_or_return_error_rows(spark, tmp_path):
    (tmp_path / "cut.WARC.ZST").write_bytes(ZSTD_FRAME + ZSTD_FRAME[:-9])
    (tmp_path / "foreign.txt").write_bytes(b"not an archive")
    assert collect_tuples(
        warc.read_archives(spark, str(tmp_path), strict=False), "offset", "error"
    ) == [
        (0, None),
        (0, "no Zstandard frame begins here"),
        (len(ZSTD_FRAME), "the archive ends inside a frame"),
    ]
    with pytest.raises(Exception, match="ends inside a frame"):
        warc.read_archives(spark, str(tmp_path / "cut.WARC.ZST")).count()


def test_empty_table(spark, tmp_path):
    assert (
        warc.write_archives(
            make_df(spark, PAGE_SCHEMA, []),
            str(tmp_path / "none"),
            school_year_datetime(1, 1),
        )
        == 0
    )
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
