"""Data repair jobs: release quarantined records and roll back faulty files.

Neither job modifies bronze. Both are idempotent and safe to rerun after a complete or partial run.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.merging import (
    DELETE,
    UPDATE,
    join_null_safe,
    prefilter_by_keys,
    newest,
)
from platewise.operators.projection import accepted_records, typed_projection
from platewise.schema import LINEAGE, PITCH, PITCH_KEY, fields_for
from platewise.session import broadcast_if_small, materialize_lookup, materialize
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.tables import unique_name
from platewise.streaming.gold import VersionScorer, follow_silver, get_scored_versions
from platewise.streaming.silver import log_and_apply_changes, merge_newer

_log = logging.getLogger(__name__)

_BAD_DATE = ["file_path", "date_text"]


@dataclass(frozen=True)
class ReleaseReport:
    """Counts of the records released from quarantine and those still quarantined."""

    released: int
    remaining: int


@dataclass(frozen=True)
class WithdrawalReport:
    """Counts of the pitches that a withdrawal restored to an earlier version and those it deleted."""

    restored: int
    deleted: int


def _resolve_date_corrections(corrections: DataFrame) -> DataFrame:
    """Return the `corrected_date` for each file and invalid date whose non-null corrections all agree."""
    date_ranges_df = corrections.groupBy(*_BAD_DATE).agg(
        F.min("game_date").alias("earliest"), F.max("game_date").alias("latest")
    )
    return date_ranges_df.filter(F.col("earliest") == F.col("latest")).select(
        *_BAD_DATE, F.col("latest").alias("corrected_date")
    )


def release_quarantine(lake: Lakehouse, corrections: DataFrame) -> ReleaseReport:
    """Upsert quarantined records with a sender-corrected date into silver, as if the date had always been valid.

    `corrections` maps a `file_path` and `date_text` to the intended `game_date`. Records without an unambiguous
    correction stay quarantined. A released record keeps its lineage, so it never overwrites a newer version, but it
    is removed from quarantine either way.
    """
    quarantine = lake.quarantine
    resolved_dates_df = materialize_lookup(_resolve_date_corrections(corrections))
    quarantine.recover()
    lake.silver.recover()
    matched_df = quarantine.read_with_loads().join(resolved_dates_df, _BAD_DATE)
    counts_by_load = dict(matched_df.groupBy("load_id").count().collect())
    if counts_by_load:
        load_id = unique_name("release")
        typed_df = typed_projection(
            lake.without_withdrawn(matched_df), carry=["corrected_date"]
        )
        lake.released.append(
            typed_df.withColumn("game_date", F.col("corrected_date")).select(
                *PITCH, *LINEAGE
            ),
            load_id,
        )
        merge_newer(lake, lake.released.read([load_id]), load_id)
        quarantine.thin_out(
            counts_by_load,
            quarantine.read_with_loads().join(
                resolved_dates_df, _BAD_DATE, "left_anti"
            ),
        )
    report = ReleaseReport(sum(counts_by_load.values()), quarantine.read().count())
    _log.info("Release finished: %s", report)
    return report


def _latest_remaining_records(
    lake: Lakehouse, pitches: DataFrame, pitch_count: int
) -> DataFrame:
    """Return the latest record from a non-withdrawn file for each given pitch. Other pitches may be included.

    Only the key of each bronze record is parsed up front; the other fields are parsed just for candidate matches.
    """
    keyed_df = typed_projection(
        lake.bronze.read(), fields_for(PITCH_KEY), carry=["data"]
    )
    bronze_df, released_df = (
        prefilter_by_keys(df, pitches, pitch_count)
        for df in (keyed_df, lake.released.read())
    )
    return newest(
        lake.without_withdrawn(accepted_records(bronze_df).unionByName(released_df))
    )


def _withdraw_from_silver(
    lake: Lakehouse, withdrawn_files_df: DataFrame
) -> WithdrawalReport:
    affected_df = materialize(
        newest(lake.pitches().join(withdrawn_files_df, "file_path", "left_semi"))
    )
    if not (affected_count := affected_df.count()):
        return WithdrawalReport(0, 0)
    keys_df = broadcast_if_small(affected_df.select(*PITCH_KEY), affected_count)
    remaining_df = _latest_remaining_records(lake, affected_df, affected_count)
    restored_df = materialize(
        join_null_safe(remaining_df, keys_df, PITCH_KEY, "left_semi")
    )
    deleted_df = join_null_safe(
        affected_df.select(restored_df.columns),
        restored_df.select(*PITCH_KEY),
        PITCH_KEY,
        "left_anti",
    )
    changes_df = restored_df.withColumn("change_type", F.lit(UPDATE)).union(
        deleted_df.withColumn("change_type", F.lit(DELETE))
    )
    log_and_apply_changes(lake, changes_df, unique_name("withdrawal"))
    restored_count = restored_df.count()
    return WithdrawalReport(restored_count, affected_count - restored_count)


def withdraw_deliveries(lake: Lakehouse, paths: DataFrame) -> WithdrawalReport:
    """Roll back silver and gold as if the files in the `file_path` column of `paths` had never been ingested.

    A pitch whose current version came from one of these files is restored from the latest non-withdrawn record and
    rescored, or deleted if there is none. Only bronze and released records can be restored, not rows imported
    directly into silver. The paths are recorded first, so that no later run or replay reintroduces their records.
    """
    scorer = VersionScorer.of_prod(lake)
    new_paths_df = lake.without_withdrawn(paths.select("file_path").dropna().distinct())
    if not new_paths_df.isEmpty():
        lake.withdrawn_files.append(new_paths_df, unique_name("withdrawal"))
    withdrawn_files_df = materialize_lookup(lake.withdrawn_files.read())
    report = _withdraw_from_silver(lake, withdrawn_files_df)

    lake.gold.recover()
    stale_df = materialize(
        get_scored_versions(lake.gold.read_with_bookkeeping()).join(
            withdrawn_files_df, "file_path", "left_semi"
        )
    )
    partition_sizes = lake.silver.partitions_of(stale_df)
    current_df = newest(
        prefilter_by_keys(
            lake.silver.read(partition_sizes), stale_df, sum(partition_sizes.values())
        )
    )
    follow_silver(
        lake,
        join_null_safe(current_df, stale_df.select(*PITCH_KEY), PITCH_KEY, "left_semi"),
        stale_df,
        scorer,
    )
    _log.info("Withdrawal finished: %s", report)
    return report
