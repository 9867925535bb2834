"""Silver to gold: score new and corrected pitches. A new model does not affect existing rows until they are rescored.

Every gold row has a score. These jobs are the only writers to gold, and each also refreshes the daily accuracy report.
"""

import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.models.ensemble import TreeEnsemble
from platewise.operators.gold_reports import daily_accuracy
from platewise.operators.merging import (
    INSERT,
    MAX_FILTERED_KEYS,
    UPDATE,
    compute_changes,
    join_null_safe,
    newer_than,
    newest,
    newest_of_stored,
    split_duplicate_candidates,
)
from platewise.operators.scoring import (
    gold_projection,
    predict_proba,
    predict_with_selected_model,
)
from platewise.schema import PITCH_KEY, SILVER
from platewise.session import (
    MAX_BROADCAST_ROWS,
    WIDE_ROW_SCAN_SETTINGS,
    cached,
    materialize,
    session_settings,
    utc_now,
)
from platewise.sources import files
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.registry import PROD, AliasChange, ModelVersion
from platewise.sources.tables import configure_task_sizes
from platewise.streaming.runner import Hook, run_available
from platewise.streaming.silver import MERGED

_log = logging.getLogger(__name__)

Scorer = Callable[[DataFrame], DataFrame]
"""Transforms silver rows into gold rows, preserving `change_type` if present."""

PitchSelector = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes silver rows and the versions already scored, and returns one row per key to score, with a `change_type`."""


@dataclass(frozen=True)
class GoldReport:
    """Summary of one scoring run."""

    gold_table: str
    model_version: int
    gold_rows: int


@dataclass(frozen=True)
class VersionScorer:
    """A `Scorer` that applies a single model and tags each row with its version."""

    version: ModelVersion
    model: TreeEnsemble

    @classmethod
    def of_prod(cls, lake: Lakehouse) -> "VersionScorer":
        """Resolve the prod model once per run. Fails before any write if there is no prod model."""
        return cls(*lake.registry.require(PROD, lake.model_name))

    def __call__(self, pitches: DataFrame) -> DataFrame:
        return gold_projection(
            predict_proba(pitches, self.model), F.lit(self.version.version), utc_now()
        )

    def report(self, lake: Lakehouse) -> GoldReport:
        """Log and return the summary of a run that used this scorer."""
        report = GoldReport(
            lake.gold.name, self.version.version, _count_gold_rows(lake)
        )
        _log.info("Scoring finished: %s", report)
        return report


@dataclass(frozen=True)
class _Baseline:
    """The state of silver at the last full sync to gold. The scoring stream starts after this point."""

    rebuilds: int
    merged_loads: list[str]

    @classmethod
    def of_silver(cls, lake: Lakehouse) -> "_Baseline":
        changes = lake.silver_changes
        return cls(
            lake.silver.rebuilds(),
            [load for load in changes.partitions() if changes.is_marked(load, MERGED)],
        )

    @classmethod
    def of_progress(cls, lake: Lakehouse) -> "_Baseline | None":
        baseline_json = files.read_text(
            lake.spark, f"{lake.progress(lake.gold_table)}.baseline"
        )
        return cls(**json.loads(baseline_json)) if baseline_json else None

    def start_progress(self, lake: Lakehouse) -> None:
        lake.reset_progress(lake.gold_table)
        files.write_text(
            lake.spark,
            f"{lake.progress(lake.gold_table)}.baseline",
            json.dumps(asdict(self)),
        )


def get_scored_versions(gold_with_metadata: DataFrame) -> DataFrame:
    """Return the silver row version that each gold row was scored from, with its `scored_at`."""
    return gold_with_metadata.select("*", "scored_from.*").select(*SILVER, "scored_at")


def refresh_daily_accuracy(
    lake: Lakehouse, partitions: Collection[str] | None = None
) -> None:
    """Recompute the stored accuracy report (one row per game date) for all of gold or the given partitions."""
    report = lake.daily_accuracy
    report.recover()
    if partitions is None or not report.partitions():
        accuracy_df = daily_accuracy(lake.gold.read())
    else:
        unchanged_df = report.read().filter(~lake.gold.belongs_to(partitions))
        accuracy_df = daily_accuracy(lake.gold.read(partitions)).unionByName(
            unchanged_df
        )
    report.overwrite(accuracy_df, sizes={})


def _count_gold_rows(lake: Lakehouse) -> int:
    """Return the gold row count from the daily report, scanning gold only if there is no report."""
    report = lake.daily_accuracy
    report.recover()
    if not report.partitions():
        return lake.gold.read().count()
    return sum(row.pitches for row in report.read().select("pitches").collect())


def _select_unscored(changes: DataFrame, scored: DataFrame) -> DataFrame:
    """`PitchSelector` for the deployment's own change feed, where processing time identifies and orders changes.

    A stored processing time later than `scored_at` was imported from a system with a different clock, so it is not
    used to discard changes as stale.
    """
    processed_at = F.col("silver_processed_time")
    scored_version = F.col("scored_edition")
    latest_scored_df = scored.groupBy(*PITCH_KEY).agg(
        F.max(processed_at).alias("scored_edition"), F.max("scored_at").alias("at")
    )
    is_already_scored = (scored_version == processed_at) | scored_version.between(
        processed_at, F.col("at")
    )
    return (
        join_null_safe(newest(changes), latest_scored_df, PITCH_KEY, "left")
        .filter(~F.coalesce(is_already_scored, F.lit(False)))
        .select(
            *SILVER,
            F.when(F.isnull("at"), INSERT).otherwise(UPDATE).alias("change_type"),
        )
    )


def score_batch(
    lake: Lakehouse,
    pitches: DataFrame,
    scorer: Scorer,
    selector: PitchSelector | None = None,
) -> None:
    """Score the pitches chosen by `selector` and upsert them into gold, leaving other rows unchanged.

    `pitches` should be cached or stored. The default selector keeps only strictly newer row versions, since the batch
    is likely to contain redelivered rows.
    """
    gold = lake.gold
    gold.recover()
    if not (partition_sizes := gold.partitions_of(pitches)):
        return
    row_count = sum(partition_sizes.values())
    if (existing_df := gold.candidates_for(pitches, partition_sizes)) is None:
        with configure_task_sizes(pitches.sparkSession, row_count):
            gold.insert(scorer(newest_of_stored(pitches, row_count)), partition_sizes)
    else:
        selector = selector or partial(
            newer_than, in_one_pass=row_count <= MAX_FILTERED_KEYS
        )
        with cached(
            scorer(selector(pitches, get_scored_versions(existing_df)))
        ) as changes:
            gold.apply(changes)
    refresh_daily_accuracy(lake, partition_sizes)


def follow_silver(
    lake: Lakehouse, silver: DataFrame, scored: DataFrame, scorer: Scorer
) -> None:
    """Sync the part of gold covered by `scored` (see `get_scored_versions`) with `silver`, skipping unchanged rows."""
    with cached(scorer(compute_changes(silver, scored))) as changes:
        lake.gold.apply(changes)
    refresh_daily_accuracy(lake)


def _rebuild_gold(
    lake: Lakehouse, scorer: Scorer, silver: DataFrame | None = None
) -> None:
    pitches = lake.pitches(silver)
    partition_sizes = lake.gold.partitions_of(pitches)
    row_count = sum(partition_sizes.values())
    with configure_task_sizes(pitches.sparkSession, row_count):
        if silver is None and row_count > MAX_BROADCAST_ROWS:
            duplicate_candidates_df, unique_df = split_duplicate_candidates(pitches)
            deduped_df = materialize(newest(duplicate_candidates_df))
            lake.gold.overwrite(
                scorer(deduped_df),
                lake.gold.partitions_of(deduped_df),
                by_date=scorer(unique_df),
            )
        else:
            lake.gold.overwrite(
                scorer(newest_of_stored(pitches, row_count)), partition_sizes
            )
    refresh_daily_accuracy(lake)


def _stream_silver_changes(lake: Lakehouse, scorer: Scorer) -> DataFrame:
    """Return the silver change stream, first fully syncing gold if it has no baseline or silver was rebuilt."""
    baseline = _Baseline.of_progress(lake)
    if baseline is None or baseline.rebuilds != lake.silver.rebuilds():
        lake.gold.recover()
        baseline = _Baseline.of_silver(lake)
        if lake.gold.partitions():
            follow_silver(
                lake,
                lake.pitches(),
                get_scored_versions(lake.gold.read_with_bookkeeping()),
                scorer,
            )
        else:
            _rebuild_gold(lake, scorer)
        baseline.start_progress(lake)
    return lake.silver_changes.stream(
        lake.max_files_per_batch, skipped=baseline.merged_loads
    )


def score_to_gold(
    lake: Lakehouse, changes: DataFrame | None = None, before_commit: Hook | None = None
) -> GoldReport:
    """Score all new silver rows, however they were written, or the `changes` stream if given, with the prod model.

    A supplied stream may have duplicate or out-of-order rows, so only its strictly newer versions replace scored rows.
    """
    scorer = VersionScorer.of_prod(lake)
    lake.unscored.recover()
    if lake.unscored.partitions():
        score_batch(lake, lake.without_withdrawn(lake.unscored.read()), scorer)
        lake.unscored.overwrite(lake.unscored.read([]))
    stream, selector = (
        (_stream_silver_changes(lake, scorer), _select_unscored)
        if changes is None
        else (changes, None)
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(lake.without_withdrawn(batch_df)) as pitches:
            score_batch(lake, pitches, scorer, selector)

    with session_settings(stream.sparkSession, WIDE_ROW_SCAN_SETTINGS):
        run_available(
            stream, process_batch, lake.progress(lake.gold_table), before_commit
        )
    return scorer.report(lake)


def model_version_as_of(history: Sequence[AliasChange], timestamp: Column) -> Column:
    """Return the model version that an alias pointed to at `timestamp`.

    While the alias was unset, its next assigned version applies; after a final removal the result is null.
    The expression is a binary search over the history, so each row costs a few comparisons and no join.
    """
    targets = [None, *(change.target for change in history)]
    for index in reversed(range(len(history))):
        targets[index] = targets[index] or targets[index + 1]

    def build_search_expr(low: int, high: int) -> Column:
        if low == high:
            return F.lit(targets[low].version if targets[low] else None).cast("int")
        mid = (low + high) // 2
        is_earlier = F.unix_micros(timestamp) < history[mid].micros
        return F.when(is_earlier, build_search_expr(low, mid)).otherwise(
            build_search_expr(mid + 1, high)
        )

    return build_search_expr(0, len(history))


def _score_point_in_time(
    lake: Lakehouse, pitches: DataFrame, history: Sequence[AliasChange]
) -> DataFrame:
    """Score each stored pitch with the model version active at its processing time, loading models in batches.

    Returns the pitches that have no applicable model version.
    """
    active_version = model_version_as_of(history, F.col("silver_processed_time"))
    required_versions = {
        version for (version,) in pitches.select(active_version).distinct().collect()
    }
    versions = dict.fromkeys(
        change.target
        for change in history
        if change.target and change.target.version in required_versions
    )

    def make_scorer(models: dict[int, TreeEnsemble]) -> Scorer:
        return lambda df: gold_projection(
            predict_with_selected_model(
                df.withColumn("version", active_version), models, "version"
            ),
            F.col("version"),
            utc_now(),
        )

    for model_batch in lake.registry.load_in_turns(versions):
        models = {
            model_version.version: model for model_version, model in model_batch.items()
        }
        score_batch(
            lake, pitches.filter(active_version.isin(list(models))), make_scorer(models)
        )
    return pitches.filter(F.isnull(active_version))


def score_backlog(
    lake: Lakehouse, changes: DataFrame | None = None, before_commit: Hook | None = None
) -> DataFrame:
    """Score the backlog as if no run had been missed, using the model that was prod when silver processed each pitch.

    Returns gold with `silver_processed_time`. A pitch with no applicable model version yet is deleted from gold and
    queued in `lake.unscored` until a run of this job or `score_to_gold` has a model for it.
    """
    history = lake.registry.alias_history(PROD, lake.model_name)
    unscored_table = lake.unscored
    unscored_table.recover()
    if unscored_table.partitions():
        unscored_table.overwrite(
            _score_point_in_time(
                lake, lake.without_withdrawn(unscored_table.read()), history
            )
        )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(lake.without_withdrawn(batch_df)) as pitches:
            existing_df = unscored_table.candidates_for(pitches)
            latest_df = materialize(
                newest(pitches)
                if existing_df is None
                else newer_than(pitches, existing_df)
            )
        unscored_df = _score_point_in_time(lake, latest_df, history)
        if not unscored_df.isEmpty():
            lake.gold.delete(unscored_df)
            refresh_daily_accuracy(lake, lake.gold.partitions_of(unscored_df))
            unscored_table.merge(unscored_df)

    stream = (
        lake.silver_changes.stream(lake.max_files_per_batch)
        if changes is None
        else changes
    )
    run_available(stream, process_batch, lake.progress(lake.gold_table), before_commit)
    return lake.gold.read_with_bookkeeping().select(
        *lake.gold.columns, "scored_from.silver_processed_time"
    )


def upsert_predictions(lake: Lakehouse, pitches: DataFrame) -> GoldReport:
    """Score a batch of silver rows with the prod model and upsert them into gold, even if they are unchanged."""
    scorer = VersionScorer.of_prod(lake)
    lake.gold.merge(scorer(newest(pitches)))
    refresh_daily_accuracy(lake, lake.gold.partitions_of(pitches))
    return scorer.report(lake)


def rescore_all(lake: Lakehouse, silver: DataFrame | None = None) -> GoldReport:
    """Overwrite gold by scoring the full silver table, or `silver` if given, with the prod model.

    The scoring checkpoint is reset first, so the next incremental run repairs an interrupted rescore. After a
    successful rescore of the deployment's own silver table, that run skips the changes that are already scored.
    """
    scorer = VersionScorer.of_prod(lake)
    lake.reset_progress(lake.gold_table)
    _rebuild_gold(lake, scorer, silver)
    if silver is None:
        _Baseline.of_silver(lake).start_progress(lake)
    return scorer.report(lake)
