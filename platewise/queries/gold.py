"""Gold layer queries: scoring jobs and reports on scored pitches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import gold_reports, layer_checks, zone
from platewise.operators.calibration import calibration_curve
from platewise.operators.features import taken_pitches
from platewise.operators.scoring import with_calls
from platewise.schema import PITCH_KEY
from platewise.session import utc_now
from platewise.sources.snapshot import Snapshot
from platewise.streaming import gold
from platewise.streaming.silver import backfill_silver

SCORES = (
    "strike_probability",
    "predicted_is_strike",
    "actual_is_strike",
    "model_version",
)


def score_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Stream silver and its updates through the prod model into an empty gold table and return it."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse()
    gold.score_to_gold(lake, snapshot.stream("silver_pitches", "silver_updates"))
    return lake.gold.read().drop("scored_at")


def score_existing_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Score imported silver, then a bronze backfill, then no new data; tag each row with its last scoring run."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse()
    lake.silver.overwrite(snapshot.table("silver_pitches"))
    gold.score_to_gold(lake)
    first_run_ended_at = utc_now()
    backfill_silver(lake, snapshot.table("bronze_records"), "backfill")
    gold.score_to_gold(lake)
    gold.score_to_gold(lake)
    run_no = F.when(F.col("scored_at") <= first_run_ended_at, 1).otherwise(2)
    return lake.gold.read().select(
        *PITCH_KEY, "pitch_call", *SCORES, run_no.alias("scored_in_run")
    )


def promote_challenger(spark: SparkSession, folder: str) -> DataFrame:
    """Score silver, promote the challenger, then score only new and updated pitches with the promoted model."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse(registry="copied")
    gold.score_to_gold(lake, snapshot.stream("silver_pitches"))
    lake.registry.promote_challenger(lake.model_name)
    gold.score_to_gold(lake, snapshot.stream("silver_pitches", "silver_updates"))
    return lake.gold.read().select(*PITCH_KEY, "pitch_call", *SCORES)


def rescore_history(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a copy of gold with silver rescored by the prod model, and compare before and after by game date."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse()
    history_df = snapshot.table("gold_history")
    lake.gold.overwrite(with_calls(history_df))
    gold.rescore_all(lake, snapshot.table("silver_pitches"))
    return gold_reports.compare_by_game_date(history_df, lake.gold.read())


def gold_merge_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Score the silver updates, upsert them into a copy of gold and return each row with its merge action."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse()
    lake.gold.overwrite(with_calls(snapshot.table("gold_history")))
    gold.upsert_predictions(lake, snapshot.table("silver_updates"))
    merged_df = lake.gold.read_with_bookkeeping()
    return merged_df.select(*PITCH_KEY, "pitch_call", *SCORES, "merge_action").fillna(
        {"merge_action": "kept"}
    )


def gold_across_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Score the backlog of silver updates, using the model that was prod when each pitch was loaded."""
    snapshot = Snapshot(spark, folder)
    scored_df = gold.score_backlog(
        snapshot.lakehouse(), snapshot.stream("silver_updates")
    )
    return scored_df.select(*PITCH_KEY, "silver_processed_time", *SCORES)


def stream_gold_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the silver updates through the scoring job and return its accuracy report by game date."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse()
    gold.score_to_gold(lake, snapshot.stream("silver_updates"))
    return lake.daily_accuracy.read()


def gold_accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the accuracy of stored predictions against the umpires' calls."""
    return gold_reports.umpire_agreement(
        Snapshot(spark, folder).table("gold_history")
    ).drop("strike_rate")


def gold_accuracy_by_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Report each model version's accuracy by week, pitching team and pitch type."""
    return gold_reports.accuracy_by_slice(Snapshot(spark, folder).table("gold_history"))


def gold_metrics_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly AUC, log loss, Brier score and accuracy per deployed version to monitor model degradation."""
    return gold_reports.metrics_by_month(Snapshot(spark, folder).table("gold_history"))


def gold_calibration_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each deployed version's calibration curve over the pitches it scored in production."""
    scored_df = taken_pitches(Snapshot(spark, folder).table("gold_history"))
    return calibration_curve(scored_df, ["model_version"]).drop("upper_edge")


def observed_strike_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the observed strike rate with the mean predicted probability in each cell of the zone grid."""
    return zone.observed_strike_zone(Snapshot(spark, folder).table("gold_history"))


def silver_gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile gold with silver, counting up-to-date, stale, unscored and orphaned pitches per game date."""
    snapshot = Snapshot(spark, folder)
    return layer_checks.silver_gold_reconciliation(
        snapshot.table("silver_pitches"), snapshot.table("gold_history")
    )


def catcher_extra_strikes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each catcher's called strikes above the model's expected count."""
    snapshot = Snapshot(spark, folder)
    return gold_reports.catcher_extra_strikes(
        snapshot.table("gold_history"), snapshot.table("silver_pitches")
    )


def surprising_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pitcher's top five misclassified pitches, ranked by prediction error."""
    return gold_reports.surprising_calls(Snapshot(spark, folder).table("gold_history"))
