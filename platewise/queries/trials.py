"""Queries that compare and calibrate hyperparameter tuning trials using their holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import calibration, isotonic, metrics, platt
from platewise.schema import BOOSTING_PARAMETERS
from platewise.sources.snapshot import Snapshot

_BY_TRIAL = ["trial_id"]


def _read_trial_scores(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.filter_valid_scores(Snapshot(spark, folder).table("trial_scores"))


def _read_tuning_trials(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("tuning_trials")


def trial_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial's exact ROC AUC, class counts and number of scores skipped as invalid probabilities."""
    return (
        _read_tuning_trials(spark, folder)
        .join(
            metrics.roc_auc(Snapshot(spark, folder).table("trial_scores"), _BY_TRIAL),
            _BY_TRIAL,
            "left",
        )
        .select("trial_id", "positives", "negatives", "skipped", "auc")
        .fillna(0, ["positives", "negatives", "skipped"])
    )


def trial_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial's log loss, Brier score and accuracy."""
    losses_df = metrics.compute_loss_metrics(
        _read_trial_scores(spark, folder), _BY_TRIAL
    )
    return (
        _read_tuning_trials(spark, folder)
        .select(_BY_TRIAL)
        .join(losses_df, _BY_TRIAL, "left")
        .fillna({"examples": 0})
    )


def best_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trial with the highest AUC in each study, with its hyperparameters."""
    best_df = metrics.best_trial(
        _read_tuning_trials(spark, folder), _read_trial_scores(spark, folder)
    )
    return best_df.select(
        "study_id",
        "trial_id",
        "trial_no",
        "best_test_auc",
        "trials_compared",
        *BOOSTING_PARAMETERS
    )


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial's approximate ROC AUC, with guaranteed bounds at most 0.005 apart."""
    return metrics.approx_roc_auc(_read_trial_scores(spark, folder), _BY_TRIAL)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial's confusion matrix at strike thresholds from 0 to 100 percent."""
    return metrics.threshold_sweep(_read_trial_scores(spark, folder), _BY_TRIAL)


def calibration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial's calibration curve over ten exact quantile bins."""
    return calibration.calibration_curve(
        _read_trial_scores(spark, folder), _BY_TRIAL
    ).drop("upper_edge", "called_strikes")


def approx_calibration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial's calibration curve, using approximate quantiles as bin edges."""
    return calibration.calibration_curve(
        _read_trial_scores(spark, folder), _BY_TRIAL, approximate=True
    ).drop("called_strikes")


def sigmoid_recalibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit Platt scaling (a slope and intercept in log-odds) to recalibrate each trial's probabilities."""
    return platt.sigmoid_recalibration(_read_trial_scores(spark, folder), "trial_id")


def isotonic_recalibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an isotonic regression (a non-decreasing step function) to recalibrate each trial's probabilities."""
    return isotonic.isotonic_recalibration(
        _read_trial_scores(spark, folder), "trial_id"
    )
