"""Bronze to silver: parse records into typed columns and keep the latest version of each pitch.

Each batch is read and decoded once. Its changed rows are appended to the change table and then merged into silver from
there. A replay reuses the stored changes, so it merges exactly the same rows.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.errors import DataQualityError
from platewise.operators.layer_checks import table_preview
from platewise.operators.merging import (
    INSERT,
    mark_as_inserts,
    newer_than,
    newest,
    newest_of_stored,
)
from platewise.operators.projection import decode_records
from platewise.schema import LINEAGE, PITCH, PITCH_KEY, QUARANTINE
from platewise.session import cached, ensure_min_partitions, utc_now
from platewise.sources import files
from platewise.sources.lakehouse import Lakehouse
from platewise.streaming.runner import Hook, resumable_run, run_available

_log = logging.getLogger(__name__)

# Marker set on a load once all of its changes have been merged into silver.
MERGED = "MERGED"


@dataclass(frozen=True)
class SilverReport:
    """Summary of one run across all of its batches and restarts.

    Each record read counts as rejected, inserted (new key), updated (key stored by an earlier run) or superseded.
    """

    silver_table: str
    silver_rows: int
    preview: DataFrame = field(repr=False)
    records_read: int = 0
    rejected: int = 0
    keys_inserted: int = 0
    keys_updated: int = 0
    superseded: int = 0


@contextmanager
def _decode_and_quarantine(
    lake: Lakehouse, records: DataFrame, load_id: str, strict: bool
) -> Iterator[DataFrame]:
    """Decode and cache the records. Quarantine those with invalid dates, or raise on the first one if `strict`."""
    with cached(
        decode_records(lake.without_withdrawn(ensure_min_partitions(records)))
    ) as decoded_df:
        rejected_df = decoded_df.filter("date_rejected").select(*QUARANTINE)
        if not strict:
            lake.quarantine.append(rejected_df.hint("rebalance"), load_id)
        elif invalid_row := rejected_df.first():
            raise DataQualityError(
                f"{invalid_row.file_path}, Date: {invalid_row.date_text!r} is not a valid date."
            )
        yield decoded_df


def _select_valid_records(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(~F.col("date_rejected")).select(*PITCH, *LINEAGE)


def log_and_apply_changes(lake: Lakehouse, changes: DataFrame, load_id: str) -> None:
    """Timestamp the changes, log them once per load for downstream consumers, and merge them into silver."""
    is_replay = lake.silver_changes.holds(load_id)
    lake.silver_changes.append(
        changes.withColumn("silver_processed_time", F.lit(utc_now())), load_id
    )
    logged_changes_df = lake.silver_changes.read([load_id])
    if not is_replay:
        lake.silver.apply(logged_changes_df)
    elif not lake.silver_changes.is_marked(load_id, MERGED):
        # These changes may be partially applied, so upsert: a row logged as an insert may already exist in silver.
        lake.silver.merge(lake.without_withdrawn(logged_changes_df))
    lake.silver_changes.mark(load_id, MERGED)


def merge_newer(lake: Lakehouse, pitches: DataFrame, load_id: str) -> None:
    """Upsert the latest row per key from `pitches` (cached or stored) if it is newer than the row in silver.

    If this load's changes are already logged, they are merged instead and `pitches` is not read.
    """
    if lake.silver_changes.holds(load_id):
        changes = lake.silver_changes.read([load_id])
    else:
        partition_sizes = lake.silver.partitions_of(pitches)
        if (
            existing_df := lake.silver.candidates_for(pitches, partition_sizes)
        ) is None:
            changes = mark_as_inserts(
                newest_of_stored(pitches, sum(partition_sizes.values()))
            )
        else:
            changes = newer_than(pitches, existing_df)
    log_and_apply_changes(lake, changes, load_id)


def _aggregate_run_counts(lake: Lakehouse, key_counts_path: str) -> dict[str, int]:
    """Aggregate the per-batch key counts under `key_counts_path` into totals for the run."""
    if not (load_ids := files.list_names(lake.spark, key_counts_path)):
        return {}
    batch_counts_df = lake.spark.read.parquet(key_counts_path, recursiveFileLookup=True)
    is_rejected = F.col("date_rejected")
    record_count = F.col("records")
    key_counts_df = batch_counts_df.groupBy(*PITCH_KEY, is_rejected).agg(
        F.sum("count").alias("records")
    )
    agg_exprs = (
        F.sum(record_count),
        F.sum(F.when(is_rejected, record_count)),
        F.count_if(~is_rejected),
    )
    read_count, rejected_count, key_count = key_counts_df.select(
        *map(F.zeroifnull, agg_exprs)
    ).first()
    inserted_count = (
        lake.silver_changes.read(load_ids)
        .filter(F.col("change_type") == INSERT)
        .count()
    )
    return {
        "records_read": read_count,
        "rejected": rejected_count,
        "keys_inserted": inserted_count,
        "keys_updated": key_count - inserted_count,
        "superseded": read_count - rejected_count - key_count,
    }


def transform_to_silver(
    lake: Lakehouse,
    records: DataFrame | None = None,
    strict: bool = False,
    before_commit: Hook | None = None,
) -> SilverReport:
    """Merge all new bronze records, or the `records` stream if given, into silver, skipping withdrawn files.

    A record replaces the stored pitch only if it is newer, so order, duplicates and batch boundaries do not matter.
    Records with invalid dates are quarantined or, if `strict`, fail their batch before it writes anything.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with _decode_and_quarantine(lake, batch_df, load_id, strict) as decoded_df:
            files.write_if_absent(
                decoded_df.groupBy(*PITCH_KEY, "date_rejected").count(),
                f"{key_counts_path}/{load_id}",
            )
            merge_newer(lake, _select_valid_records(decoded_df), load_id)

    lake.silver.recover()
    lake.quarantine.recover()
    stream = (
        lake.bronze.stream(lake.max_files_per_batch) if records is None else records
    )
    checkpoint = lake.progress(lake.silver_table)
    with resumable_run(lake.spark, checkpoint) as run:
        key_counts_path = f"{run.folder}/keys"
        run_available(stream, process_batch, checkpoint, before_commit)
        counts = _aggregate_run_counts(lake, key_counts_path)
    silver = lake.silver.read()
    report = SilverReport(
        lake.silver.name, silver.count(), table_preview(silver), **counts
    )
    _log.info("Transformation finished: %s", report)
    return report


def backfill_silver(
    lake: Lakehouse, records: DataFrame, load_id: str, strict: bool = False
) -> None:
    """Upsert a batch of raw records into silver, replacing existing pitches regardless of their timestamps.

    Rerunning with the same `load_id` completes an interrupted backfill and is otherwise a no-op.
    """
    lake.silver.recover()
    lake.quarantine.recover()
    with _decode_and_quarantine(lake, records, load_id, strict) as decoded_df, cached(
        newest(_select_valid_records(decoded_df))
    ) as incoming_df:
        log_and_apply_changes(lake, lake.silver.classify(incoming_df), load_id)
