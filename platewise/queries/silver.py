"""Queries that build, merge and repair the silver table of typed pitches and track its changes."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import layer_checks, pitching
from platewise.operators.merging import newest
from platewise.plans.replay import interrupt_and_resume
from platewise.schema import FEATURES, LINEAGE, PITCH, PITCH_KEY, SILVER
from platewise.session import materialize, create_literal_df, ensure_min_partitions
from platewise.sources.snapshot import Snapshot
from platewise.streaming import silver
from platewise.streaming.bronze import import_records
from platewise.streaming.change_feed import (
    RECORD_VERSION_KEY,
    sequence_changes,
    publish_editions,
)

# Pitch columns included in query output: key, type, call and features, in silver schema order.
SHOWN = tuple(
    column
    for column in PITCH
    if column in (*PITCH_KEY, "tagged_pitch_type", "pitch_call", *FEATURES)
)


def transform_to_silver(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Stream bronze records into an empty silver table and return it. If `strict`, an invalid date fails the run."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse()
    silver.transform_to_silver(lake, snapshot.stream("bronze_records"), strict)
    return lake.silver.read().select("pitch_no", *SHOWN, *LINEAGE)


def silver_resume(
    spark: SparkSession,
    folder: str,
    first_run_at: datetime = datetime(2025, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Exercise stream recovery in three runs: early batches, the rest with a stop and restart, then no new data."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse()
    bronze_df = ensure_min_partitions(snapshot.table("bronze_records"))
    is_early_batch = F.col("file_batch_time") < first_run_at
    transform = partial(silver.transform_to_silver, lake)

    import_records(lake, bronze_df.filter(is_early_batch), "early")
    first_report = transform()
    import_records(lake, bronze_df.filter(~is_early_batch), "late")
    reports = [first_report, interrupt_and_resume(transform), transform()]
    metrics = (
        "records_read",
        "rejected",
        "keys_inserted",
        "keys_updated",
        "superseded",
        "silver_rows",
    )
    rows = [
        (run_no, *(getattr(report, name) for name in metrics))
        for run_no, report in enumerate(reports, start=1)
    ]
    return create_literal_df(
        spark, rows, {"run_no": "int", **dict.fromkeys(metrics, "bigint")}
    )


def silver_merge_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all bronze records into a copy of the snapshot's silver table; return each row with its merge action."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse()
    lake.silver.overwrite(snapshot.table("silver_pitches"))
    silver.backfill_silver(lake, snapshot.table("bronze_records"), "backfill")
    merged_df = lake.silver.read_with_bookkeeping()
    return merged_df.select(*SHOWN, *LINEAGE, "merge_action").fillna(
        {"merge_action": "kept"}
    )


def silver_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver inserts and updates, numbered per pitch, excluding duplicate and stale rows."""
    snapshot = Snapshot(spark, folder)
    initial_df = snapshot.table("silver_pitches")
    updates_df = snapshot.stream("silver_updates")
    feed = publish_editions(snapshot.lakehouse(), initial_df, updates_df)
    return sequence_changes(feed.read()).select(
        *RECORD_VERSION_KEY, "change_no", "change_type", "file_name", "pitch_call"
    )


def silver_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver from a snapshot and subsequent changes, save it, and read it back by table name."""
    snapshot = Snapshot(spark, folder)
    rebuilt_table = snapshot.lakehouse().merge_table(
        "silver_rebuilt", {**SILVER, "rows_seen": "bigint"}
    )
    rebuilt_table.overwrite(newest(snapshot.silver_editions(), count_as="rows_seen"))
    lineage_columns = [column for column in LINEAGE if column != "file_name"]
    return spark.table(rebuilt_table.name).select(
        *SHOWN, *lineage_columns, "silver_processed_time", "rows_seen"
    )


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each column that late-arriving corrections change, populate or set to null."""
    snapshot = Snapshot(spark, folder)
    return layer_checks.correction_impact(
        snapshot.table("silver_pitches"), snapshot.table("silver_updates")
    )


def pitch_sequence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing pitches, calls inconsistent with the next count, and pitches after a plate appearance ended."""
    return pitching.sequence_audit(
        newest(Snapshot(spark, folder).silver_editions(), keep=pitching.SEQUENCE_INPUTS)
    )


def pitcher_arsenal(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize current silver by pitcher and pitch type: usage, speed, spin, movement, called strikes and whiffs."""
    latest_df = newest(
        Snapshot(spark, folder).silver_editions(), keep=pitching.ARSENAL_INPUTS
    )
    return pitching.arsenals(materialize(latest_df))


def approx_distinct_pitches(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct pitch and player counts per month as a cheap sanity check on the merges."""
    return layer_checks.approx_distinct_pitches(
        Snapshot(spark, folder).silver_editions()
    )


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts, distinct pitch counts and last write times for bronze, silver and gold."""
    layer_dfs = map(
        Snapshot(spark, folder).table,
        ("bronze_records", "silver_pitches", "gold_history"),
    )
    return layer_checks.layer_counts(*layer_dfs)


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 silver rows with all columns, latest game first."""
    return layer_checks.table_preview(Snapshot(spark, folder).table("silver_pitches"))
