"""Write pages to gzipped WARC archives, and read archives of any size in parallel splits.

Archives have no index. Each task scans its byte range for the gzip magic number, validates each candidate by decoding
it, and reads the records that start within the range. Tasks open files through PyArrow, so the folder can be on any
shared file system that PyArrow can access.
"""

import math
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.batches import map_rows
from platewise.llm.documents import coalesce_to_empty
from platewise.llm.shuffles import LookupTable
from platewise.llm.warc_records import (
    ArchiveReader,
    CorruptArchiveError,
    WarcRecord,
    build_page_member,
    sha1_base32,
    split_message,
)
from platewise.session import utc_now
from platewise.sources import files

MAX_SPLIT_BYTES = 2**26
_MIN_SPLIT_BYTES = 2**19

_RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, url string, page_id bigint, refers_to bigint, "
    "refers_to_record string, payload_bytes bigint, payload_digest string, payload binary"
)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow file system and the path within it."""
    scheme, _, local_path = path.partition(":")
    return (
        (fs.LocalFileSystem(), local_path)
        if scheme == "file"
        else fs.FileSystem.from_uri(path)
    )


def _with_revisit_references(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return `page_id`, `url`, `payload` and `refers_to` (for duplicates the lowest id with that payload, else null)."""
    payloads_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        coalesce_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    by_digest = payloads_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates_df = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    joined_df = LookupTable(duplicates_df, ["digest"], "copies").join(
        payloads_df, spread_by="page_id"
    )
    return joined_df.select("page_id", "url", "payload", refers_to.alias("refers_to"))


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> int:
    """Write one record per row to a new `folder`, one file per task, and return the record count.

    The payload is the full `html` as UTF-8, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the lowest `page_id` is stored as a response and the rest as revisits. Duplicate rows are all
    written, as identical records. Pages with a null id are never referenced, and a missing `url` is stored as
    `about:blank`. Other columns are ignored, and empty input leaves the folder empty.

    Each file is written to a temporary path and renamed once complete. A retried task overwrites its own file.
    """
    spark = pages_df.sparkSession
    output_path = files.qualify_path(spark, files.ManagedFolder(spark, folder).path)
    timestamp = (date or utc_now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Iterator[tuple[Any, ...]]) -> Iterator[tuple[int]]:
        if (first_row := next(rows, None)) is None:
            return
        file_system, path = _resolve_filesystem(output_path)
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for row in chain([first_row], rows):
                stream.write(build_page_member(*row, timestamp))
                record_count += 1
        file_system.move(
            temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        )
        yield (record_count,)

    counts_df = map_rows(
        _with_revisit_references(pages_df, min_revisit_bytes),
        write_partition,
        "records bigint",
    )
    return counts_df.select(F.zeroifnull(F.sum("records"))).first()[0]


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _record_to_row(path: str, record: WarcRecord) -> tuple[Any, ...]:
    """Convert a WARC record to a row matching `_RECORD_SCHEMA`."""
    headers = record.fields
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_message(record.block) if is_http else ({}, record.block)
    )
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if headers.get("warc-type") == "revisit":
        payload_fields = (
            _parse_int(http_headers.get("content-length")),
            declared_digest or None,
            None,
        )
    else:
        digest = sha1_base32(payload)
        if (
            algorithm == "sha1"
            and len(declared_digest) == len(digest)
            and declared_digest.upper() != digest
        ):
            raise CorruptArchiveError(
                f"The payload at byte {record.offset} of {path} does not match its digest."
            )
        payload_fields = len(payload), digest, payload
    record_fields = (
        headers.get(name) for name in ("warc-type", "warc-record-id", "warc-target-uri")
    )
    page_ids = (
        _parse_int(headers.get(name)) for name in ("page-id", "refers-to-page-id")
    )
    return (
        path,
        record.offset,
        *record_fields,
        *page_ids,
        headers.get("warc-refers-to"),
        *payload_fields,
    )


def _read_ranges(ranges: Iterator[tuple[str, int, int]]) -> Iterator[tuple[Any, ...]]:
    for path, start, stop in ranges:
        file_system, file_path = _resolve_filesystem(path)
        with file_system.open_input_file(file_path) as file:
            yield from (
                _record_to_row(path, record)
                for record in ArchiveReader(file, path).records(start, stop)
            )


def read_archives(
    spark: SparkSession, folder: str, max_split_bytes: int = MAX_SPLIT_BYTES
) -> DataFrame:
    """Read the folder's `*.warc.gz` files into one row per record, regardless of split size.

    Each row has the record's `path`, `offset`, `record_type`, `record_id`, `url`, `payload`, `payload_bytes` and
    `payload_digest` (base32 SHA-1). Revisits have a null payload, take the size and digest from their headers, and
    reference their response in `refers_to_record`. `page_id` and `refers_to` are null unless `write_archives` set them.
    Any corruption fails the read with the file path and offset, so records are never silently dropped.
    """
    archives_df = (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter="*.warc.gz")
        .filter("length > 0")
    )
    total_bytes = archives_df.select(F.zeroifnull(F.sum("length"))).first()[0]
    target_split_bytes = total_bytes // (4 * spark.sparkContext.defaultParallelism)
    split_bytes = min(max_split_bytes, max(target_split_bytes, _MIN_SPLIT_BYTES))
    starts = F.explode(
        F.sequence(
            F.lit(0).cast("bigint"),
            F.col("length") - 1,
            F.lit(split_bytes).cast("bigint"),
        )
    )
    ranges_df = archives_df.select("path", starts.alias("start")).withColumn(
        "stop", F.col("start") + split_bytes
    )
    num_partitions = max(math.ceil(total_bytes / max(split_bytes, _MIN_SPLIT_BYTES)), 1)
    return map_rows(ranges_df.repartition(num_partitions), _read_ranges, _RECORD_SCHEMA)


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `html` for all responses and revisits, resolving revisits to the original payload.

    `html` is null if the referenced response is missing, and invalid UTF-8 is replaced with U+FFFD. `records_df` is
    scanned multiple times.
    """
    responses_df, revisits_df = (
        records_df.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    reference_counts_df = revisits_df.groupBy("refers_to_record").count()
    payloads_df = responses_df.select(
        F.col("record_id").alias("refers_to_record"), "payload"
    )
    originals_df = payloads_df.join(
        reference_counts_df, "refers_to_record"
    ).dropDuplicates(["refers_to_record"])
    lookup = LookupTable(
        originals_df, ["refers_to_record"], "count", F.length("payload")
    )
    resolved_df = lookup.join(revisits_df.drop("payload"), spread_by="offset").drop(
        "count"
    )
    html = F.make_valid_utf8(F.col("payload").cast("string")).alias("html")
    return responses_df.unionByName(resolved_df).select("page_id", "url", html)
