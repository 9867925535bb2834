"""Rebuild a landing folder from a log of delivery notices that include the file contents."""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators.deliveries import (
    LANDING_PATH_PREFIX,
    notice_file_name,
    first_arrivals,
)
from platewise.sources import files

_MAX_FILE_NAME_LENGTH = 200


def _safe_file_name() -> Column:
    """URL-encode the notice's file name and shorten it if needed, since the file system may reject the original.

    The prefix and suffix are preserved, so hidden files and file extensions can still be detected.
    """
    encoded = F.url_encode(notice_file_name())
    affix_length = F.lit(64)
    shortened = F.concat(
        F.left(encoded, affix_length),
        F.sha2("file_path", 256),
        F.right(encoded, affix_length),
    )
    return F.when(F.length(encoded) <= _MAX_FILE_NAME_LENGTH, encoded).otherwise(
        shortened
    )


def deliver(notices_df: DataFrame, folder: str) -> None:
    """Write the earliest version of each top-level landing file in `notices_df` to `folder`.

    Tasks write in parallel. Each file is written to a temporary path and then renamed, so retries are safe.
    """
    spark = notices_df.sparkSession
    files.make_folder(spark, folder)
    # Arrow uses the s3 URI scheme where Hadoop uses s3a.
    folder_uri = re.sub(r"\As3a:", "s3:", files.to_uri(spark, folder))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for stored_name, content in zip(
                batch["stored_name"].to_pylist(), batch["content"], strict=True
            ):
                temp_path = f"{root}/.{uuid.uuid4().hex}.partial"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{stored_name}")
            yield batch.select(["stored_name"])

    name = notice_file_name()
    is_top_level_file = (
        F.col("file_path") == F.concat(F.lit(LANDING_PATH_PREFIX), name)
    ) & ~name.isin("", ".", "..")
    (
        notices_df.filter(is_top_level_file)
        .groupBy(_safe_file_name().alias("stored_name"))
        .agg(F.min_by("content", "arrived_at").alias("content"))
        .mapInArrow(write_files, "stored_name string")
        .write.format("noop")
        .mode("append")
        .save()
    )


def manifest(notices_df: DataFrame) -> DataFrame:
    """Map each ingestible file's `stored_name` from `deliver` to the path, name and timestamps in its first notice."""
    first_arrivals_df = first_arrivals(notices_df, ["file_modification_time"])
    return first_arrivals_df.withColumns(
        {"stored_name": _safe_file_name(), "file_name": notice_file_name()}
    )
