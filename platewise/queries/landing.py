"""Landing zone queries: ingestion into bronze and file-level data quality checks."""

from datetime import UTC, datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.payload import payload_json
from platewise.operators import deliveries
from platewise.plans.replay import DeliveryReplay, interrupt_and_resume
from platewise.session import create_literal_df, ensure_min_partitions
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.snapshot import Snapshot
from platewise.streaming import bronze


def ingest_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver all files, ingest them into an empty bronze table and return it with payloads as JSON strings."""
    lake = Lakehouse.scratch(spark)
    landing = DeliveryReplay(
        lake, Snapshot(spark, folder).table("landing_files")
    ).deliver()
    bronze.ingest_to_bronze(lake, landing.folder, landing.manifest())
    bronze_df = lake.bronze.read()
    return bronze_df.withColumn("data", payload_json(bronze_df)).drop(
        "file_batch_time", "last_update_time"
    )


def ingest_resume(
    spark: SparkSession,
    folder: str,
    first_run_at: datetime = datetime(2025, 4, 28, tzinfo=UTC),
) -> DataFrame:
    """Exercise ingestion recovery over three runs: initial load, interrupted and resumed load, and no-op."""
    lake = Lakehouse.scratch(spark)
    landing = DeliveryReplay(lake, Snapshot(spark, folder).table("landing_files"))
    ingest = partial(bronze.ingest_to_bronze, lake, landing.folder, landing.manifest())

    def count_files_and_records() -> tuple[int, int]:
        return tuple(
            lake.bronze.read().agg(F.count_distinct("file_path"), F.count("*")).first()
        )

    cumulative_counts = [(0, 0)]
    landing.deliver(until=first_run_at)
    ingest()
    cumulative_counts.append(count_files_and_records())
    landing.deliver()
    interrupt_and_resume(ingest)
    cumulative_counts.append(count_files_and_records())
    ingest()
    cumulative_counts.append(count_files_and_records())
    run_stats = [
        (run_no, files - prev_files, records - prev_records, records)
        for run_no, ((prev_files, prev_records), (files, records)) in enumerate(
            pairwise(cumulative_counts), start=1
        )
    ]
    schema = {
        "run_no": "int",
        "files_added": "bigint",
        "records_added": "bigint",
        "bronze_rows": "bigint",
    }
    return create_literal_df(spark, run_stats, schema)


def bronze_append_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append new files with their arrival times to a copy of the snapshot's bronze table; return one row per file."""
    snapshot = Snapshot(spark, folder)
    lake = Lakehouse.scratch(spark)
    bronze.import_records(
        lake, ensure_min_partitions(snapshot.table("bronze_records")), "snapshot"
    )
    landing = DeliveryReplay(lake, snapshot.table("landing_files")).deliver()
    bronze.ingest_to_bronze(lake, landing.folder, landing.manifest(with_arrival=True))
    return (
        spark.table(lake.bronze.name)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("records"),
            *(
                F.max(column).alias(column)
                for column in ("file_size", "file_modification_time", "arrived_at")
            ),
        )
    )


def file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each landed file was ingested and whether it duplicates another file."""
    return deliveries.file_lineage(Snapshot(spark, folder).table("landing_files"))


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift in delivered files: added, missing or reordered headers."""
    return deliveries.header_drift(Snapshot(spark, folder).table("landing_files"))


def ragged_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Report CSV records that ingestion pads or truncates because their field count does not match the header."""
    return deliveries.ragged_csv_records(Snapshot(spark, folder).table("landing_files"))
