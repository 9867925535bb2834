"""Repair queries that release quarantined records and roll back faulty file deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.bronze_checks import incomplete_files
from platewise.operators.merging import join_null_safe
from platewise.plans import repairs
from platewise.queries.silver import SHOWN
from platewise.schema import PITCH_KEY
from platewise.session import materialize, ensure_min_partitions, utc_now
from platewise.sources.snapshot import Snapshot
from platewise.streaming.bronze import import_records
from platewise.streaming.gold import score_to_gold
from platewise.streaming.silver import transform_to_silver

RELEASE_SHOWS = (*SHOWN, "file_path", "file_modification_time", "file_batch_time")


def quarantine_release(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver, release quarantined records with date corrections, and return each row with its merge action."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse()
    transform_to_silver(lake, snapshot.stream("bronze_records"))
    is_written_by_release = F.col("silver_processed_time") > utc_now()
    repairs.release_quarantine(lake, snapshot.table("date_corrections"))
    action = F.when(is_written_by_release, F.col("merge_action")).otherwise("kept")
    return lake.silver.read_with_bookkeeping().select(
        *RELEASE_SHOWS, action.alias("merge_action")
    )


def withdraw_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold, roll back files missing a pitch column, and report the outcome for each pitch."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse()
    import_records(
        lake, ensure_min_partitions(snapshot.table("bronze_records")), "snapshot"
    )
    transform_to_silver(lake)
    score_to_gold(lake)
    before_df = materialize(
        lake.silver.read().select(
            *PITCH_KEY, F.col("file_path").alias("file_path_before")
        )
    )
    repairs.withdraw_deliveries(lake, incomplete_files(lake.bronze.read()))

    silver_df = lake.silver.read().select(
        *PITCH_KEY, F.struct("file_path", "pitch_call").alias("after")
    )
    gold_df = lake.gold.read().select(*PITCH_KEY, "strike_probability")
    is_unchanged = F.equal_null("file_path_before", "after.file_path")
    return join_null_safe(
        join_null_safe(before_df, silver_df, PITCH_KEY, "left"),
        gold_df,
        PITCH_KEY,
        "left",
    ).select(
        *PITCH_KEY,
        F.when(F.isnull("after"), "deleted")
        .when(is_unchanged, "kept")
        .otherwise("restored")
        .alias("action"),
        "file_path_before",
        F.col("after.file_path").alias("file_path_after"),
        "after.pitch_call",
        "strike_probability",
    )
