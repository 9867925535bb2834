"""Ingest every raw record from the landing folder into bronze exactly once."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.payload import payload_variant
from platewise.session import WRITE_SETTINGS, session_settings, utc_now
from platewise.sources import files
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.landing import (
    parse_csv_records,
    extract_file_headers,
    stream_lines,
)
from platewise.streaming.runner import Hook, resumable_run, run_available, get_stream_id

_log = logging.getLogger(__name__)

_SMALL_FILE_SETTINGS = {
    # Each game is a small file. With Spark's default open cost, a task would read only 32 and write a tiny file itself.
    "spark.sql.files.openCostInBytes": "16k",
    # A task then holds thousands of file headers; by default it falls back to sort-based aggregation after 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
}


@dataclass(frozen=True)
class BronzeReport:
    """The outcome of one ingestion run."""

    bronze_table: str
    bronze_rows: int


def add_audit_columns(
    records: DataFrame, run_time: datetime, write_time: datetime
) -> DataFrame:
    """Add the run start time and the write time as audit columns."""
    return records.withColumns(
        {"file_batch_time": F.lit(run_time), "last_update_time": F.lit(write_time)}
    )


def _apply_manifest_metadata(headers_df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add each file's manifest metadata, which takes precedence over file system metadata."""
    metadata_columns = [name for name in manifest.columns if name != "stored_name"]
    metadata_df = manifest.select(
        F.col("stored_name").alias("file_name"),
        F.struct(*metadata_columns).alias("notice"),
    )
    overrides = {
        name: (
            F.coalesce(f"notice.{name}", name)
            if name in headers_df.columns
            else F.col(f"notice.{name}")
        )
        for name in metadata_columns
    }
    return (
        headers_df.join(metadata_df, "file_name", "left")
        .withColumns(overrides)
        .drop("notice")
    )


def _get_externally_loaded_paths(lake: Lakehouse, stream_id: str) -> DataFrame:
    """Return the file paths in loads not written by the given stream. Each such load is only ever scanned once."""
    loaded_files = lake.loaded_files
    for load_id in sorted(lake.bronze.partitions() - loaded_files.partitions()):
        if get_stream_id(load_id) != stream_id:
            loaded_files.append(
                lake.bronze.read([load_id]).select("file_path").distinct(), load_id
            )
    return loaded_files.read()


def ingest_to_bronze(
    lake: Lakehouse,
    landing_folder: str,
    manifest: DataFrame | None = None,
    before_commit: Hook | None = None,
) -> BronzeReport:
    """Append the records of every new CSV file in `landing_folder` to bronze.

    The optional `manifest` has one row per file, keyed by its `stored_name` in the folder. Its other columns override
    lineage columns of the same name or are added as extra metadata. Files already loaded another way, such as by an
    import or a stream whose checkpoint was lost, are identified by path and skipped. All records in a run share one
    `file_batch_time`, even if the run is interrupted and resumed.
    """
    spark, bronze = lake.spark, lake.bronze
    get_loaded_paths = cache(
        lambda stream_id: _get_externally_loaded_paths(lake, stream_id)
    )
    files.make_folder(spark, landing_folder)
    if manifest is not None:
        bronze.widen(dict(manifest.drop("stored_name").dtypes))

    def write_batch(lines_df: DataFrame, load_id: str) -> None:
        headers_df = (
            extract_file_headers(lines_df)
            if manifest is None
            else _apply_manifest_metadata(extract_file_headers(lines_df), manifest)
        )
        new_headers_df = headers_df.join(
            get_loaded_paths(get_stream_id(load_id)), "file_path", "left_anti"
        )
        bronze.append(
            add_audit_columns(
                parse_csv_records(lines_df, new_headers_df), run.started, utc_now()
            ),
            load_id,
        )

    checkpoint = lake.progress(lake.bronze_table)
    with session_settings(spark, _SMALL_FILE_SETTINGS), resumable_run(
        spark, checkpoint
    ) as run:
        run_available(
            stream_lines(spark, landing_folder, lake.max_files_per_batch),
            write_batch,
            checkpoint,
            before_commit,
        )
    report = BronzeReport(bronze.name, bronze.read().count())
    _log.info("Ingestion finished: %s", report)
    return report


def import_records(lake: Lakehouse, records: DataFrame, load_id: str) -> None:
    """Import exported bronze records as one load, preserving their lineage. Reimporting the same load is a no-op."""
    with session_settings(lake.spark, WRITE_SETTINGS):
        lake.bronze.append(
            records.withColumn("data", payload_variant(records)), load_id
        )
