"""Bronze layer queries: typed projections and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import bronze_checks, projection
from platewise.schema import FEATURES, PITCH_KEY
from platewise.session import ensure_min_partitions
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.snapshot import Snapshot
from platewise.streaming.monitors import track_arrival_lag


def _read_bronze_records(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("bronze_records")


def typed_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the game situation, outcome and batted-ball columns of all bronze records; invalid values become null."""
    excluded_columns = (
        *PITCH_KEY[1:],
        *FEATURES,
        "tagged_pitch_type",
        "pitch_call",
        "file_name",
    )
    return projection.typed_projection(
        ensure_min_partitions(_read_bronze_records(spark, folder))
    ).drop(*excluded_columns)


def bronze_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most recently loaded records."""
    return projection.bronze_preview(_read_bronze_records(spark, folder))


def payload_key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List each payload key, when it was first seen and whether it maps to a silver column."""
    return bronze_checks.payload_key_inventory(
        ensure_min_partitions(_read_bronze_records(spark, folder))
    )


def numeric_cast_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each numeric field that lenient casting converts to null."""
    return bronze_checks.numeric_cast_losses(
        ensure_min_partitions(_read_bronze_records(spark, folder))
    )


def strict_cast_failures(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Report cast failures per file for the data provider to correct; with `strict`, raise on the first one."""
    return bronze_checks.strict_cast_failures(
        ensure_min_partitions(_read_bronze_records(spark, folder)), strict
    )


def game_date_validation(spark: SparkSession, folder: str) -> DataFrame:
    """List each distinct game date string and whether it parses as a valid date."""
    return bronze_checks.game_date_validation(_read_bronze_records(spark, folder))


def pitch_key_collisions(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Report duplicate pitch keys within each ingestion batch; with `strict`, raise on the first one."""
    return bronze_checks.pitch_key_collisions(
        ensure_min_partitions(_read_bronze_records(spark, folder)), strict
    )


def stream_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bronze records through the arrival lag monitor and return its report."""
    return track_arrival_lag(
        Lakehouse.scratch(spark), Snapshot(spark, folder).stream("bronze_records")
    )
