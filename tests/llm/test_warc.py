"""Tests for WARC round trips and split boundaries, using synthetic pages and deliberately corrupted data."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from platewise.llm import queries, warc
from platewise.llm.warc_records import ArchiveReader, CorruptArchiveError
from tests.builders import values
from tests.llm.corpus import sort_nulls_first, pages, generate_text
from tests.test_session import fail_first_attempt

ROWS = [
    (5, "https://example.org/a", "<p>café</p>"),
    (3, "https://example.org/b", "<p>café</p>"),
    (None, "https://example.org/c", "<p>café</p>"),
    (7, "https://example.org/d", None),
    (8, "https://example.org/e", ""),
    (9, "https://example.org/f", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (9, "https://example.org/f", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (-1, "https://example.org/g", generate_text(1, 200_000)),
]


def member(block, level=6):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level, mtime=0)


def read_in_ranges(data, split_bytes):
    splits = (
        ArchiveReader(pa.BufferReader(data), "test").records(
            offset, offset + split_bytes
        )
        for offset in range(0, len(data), split_bytes)
    )
    return [record.block for records in splits for record in records]


@pytest.mark.parametrize("split", [97, 1_000, 50_000, 10**6])
def test_splits_read_each_record_once_despite_nested_archives(split):
    random_bytes = random.Random(1).randbytes
    nested_archive = b"".join(member(random_bytes(3_000)) for _ in range(40))
    blocks = [
        b"",
        random_bytes(500),
        b"\x1f\x8b\x08" * 50,
        nested_archive,
        random_bytes(30_000),
        member(b"inner"),
        b"last",
    ]
    assert (
        read_in_ranges(b"".join(member(block, level=0) for block in blocks), split)
        == blocks
    )


def test_handles_single_byte_splits():
    blocks = [b"first", b"", b"third" * 30]
    assert read_in_ranges(b"".join(map(member, blocks)), 1) == blocks


@pytest.mark.parametrize("split", [100, 10**6])
@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-9], lambda data: data[:400] + b"??" + data[402:], bytes.lower],
)
def test_corrupt_archive_raises(split, damage):
    data = b"".join(member(random.Random(seed).randbytes(100)) for seed in range(6))
    with pytest.raises(CorruptArchiveError, match="no whole record"):
        read_in_ranges(damage(data), split)


@pytest.mark.usefixtures("either_join")
def test_round_trip_deduplicates_payloads(spark, tmp_path):
    folder = str(tmp_path / "a crawl%20")
    assert warc.write_archives(pages(spark, ROWS).coalesce(2), folder) == len(ROWS)
    records_df = warc.read_archives(spark, folder, max_split_bytes=20_000)

    def build_expected_row(page_id, payload):
        refers_to = {5: 3, None: 3, 8: 7}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        )

    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert values(records_df, *columns) == sort_nulls_first(
        build_expected_row(page_id, (html or "").encode()) for page_id, _, html in ROWS
    )
    assert values(warc.restore_pages(records_df)) == sort_nulls_first(
        (page_id, url, html or "") for page_id, url, html in ROWS
    )


def test_skips_dedup_for_small_payloads_sanitizes_urls_and_rejects_overwrite(
    spark, tmp_path
):
    rows = [(1, None, "x"), (2, "https://example.org/\r\nWARC-Type: revisit", "x")]
    warc.write_archives(pages(spark, rows), str(tmp_path / "out"), min_revisit_bytes=2)
    assert values(
        warc.read_archives(spark, str(tmp_path / "out")),
        "page_id",
        "url",
        "record_type",
    ) == [
        (1, "about:blank", "response"),
        (2, "https://example.org/%0D%0AWARC-Type:%20revisit", "response"),
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, rows), str(tmp_path / "out"))


def test_modified_payload_fails_digest_check(spark, tmp_path):
    warc.write_archives(pages(spark, ROWS[:1]), str(tmp_path / "out"))
    (archive,) = (tmp_path / "out").iterdir()
    archive.write_bytes(
        gzip.compress(gzip.decompress(archive.read_bytes()).replace(b"<p>", b"<b>"))
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        warc.read_archives(spark, str(tmp_path / "out")).count()


def test_handles_empty_input(spark, tmp_path):
    assert warc.write_archives(pages(spark, []), str(tmp_path / "out")) == 0
    assert warc.read_archives(spark, str(tmp_path / "out")).isEmpty()


def test_query_returns_payload_size_for_every_page(spark, small_snapshot):
    expected = values(
        queries.table(spark, small_snapshot, "pages"), "page_id", "octet_length(html)"
    )
    assert (
        values(
            queries.warc_round_trip(spark, small_snapshot), "page_id", "payload_bytes"
        )
        == expected
    )


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    rows = [(page_id, None, generate_text(page_id, 40_000)) for page_id in range(20)]
    assert warc.write_archives(
        fail_first_attempt(pages(spark, rows).coalesce(1)), str(tmp_path / "out")
    ) == len(rows)
    assert values(warc.read_archives(spark, str(tmp_path / "out")), "page_id") == [
        (page_id,) for page_id in range(20)
    ]
