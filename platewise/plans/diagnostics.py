"""Diagnostic tables for reviewing a model before promotion."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.calls import threshold_predict
from platewise.operators.attribution import (
    importance_ranking,
    coalesce_for_attribution,
    tree_attributions,
)
from platewise.operators.calibration import calibration_curve
from platewise.operators.scoring import predict_proba
from platewise.operators.splits import Split
from platewise.operators.zone import typical_pitch, zone_surface
from platewise.plans.tuning import Trial
from platewise.schema import PITCH_KEY
from platewise.session import cached, materialize, run_concurrently
from platewise.sources.experiments import TrainingRun, write_importance_csv


class Diagnostics:
    """Writes the `calibration`, `attributions`, `importance` and `zone_surface` tables for the models of one run."""

    def __init__(self, run: TrainingRun, split: Split):
        self._run = run
        self._test = split.part("test")
        self._to_explain = coalesce_for_attribution(self._test, split.size("test"))
        self._typical = materialize(typical_pitch(split.part("train")))

    def store(self, trial: Trial) -> None:
        """Compute and write all four diagnostic tables for one trial."""
        steps = (
            self._store_calibration,
            self._store_attributions,
            self._store_zone_surface,
        )
        run_concurrently(self._run.spark, [partial(step, trial) for step in steps])

    def _store_calibration(self, trial: Trial) -> None:
        scored_df = predict_proba(self._test, trial.model).select(
            "split", "is_strike", "strike_probability"
        )
        with cached(scored_df):
            self._run.write(
                "calibration", trial.trial_no, calibration_curve(scored_df, ["split"])
            )

    def _store_attributions(self, trial: Trial) -> None:
        attributions_df = tree_attributions(self._to_explain, trial.model, PITCH_KEY)
        stored_attributions_df = self._run.write(
            "attributions", trial.trial_no, attributions_df
        )
        importance_df = self._run.write(
            "importance", trial.trial_no, importance_ranking(stored_attributions_df)
        )
        write_importance_csv(
            importance_df, f"{self._run.path('reports', trial.trial_no)}/importance.csv"
        )

    def _store_zone_surface(self, trial: Trial) -> None:
        self._run.write(
            "zone_surface", trial.trial_no, zone_surface(self._typical, trial.model)
        )


def summarize_diagnostics(run: TrainingRun) -> DataFrame:
    """Return one row per trial with stored diagnostics, holding its test AUC and summary statistics for each table."""
    abs_error = F.abs(F.col("mean_predicted") - F.col("observed_rate"))
    aggregates_by_table = {
        "calibration": [
            F.count("*").alias("calibration_bins"),
            (F.sum(abs_error * F.col("examples")) / F.sum("examples")).alias(
                "calibration_error"
            ),
        ],
        "attributions": [F.count("*").alias("attribution_rows")],
        "importance": [
            F.min_by("feature", "importance_rank").alias("top_feature"),
            F.max("mean_abs_shap").alias("top_mean_abs_shap"),
        ],
        "zone_surface": [
            F.count("*").alias("zone_points"),
            F.sum(threshold_predict()).alias("strike_points"),
        ],
    }
    summary_df = run.read("trials").select("trial_no", "test_rows", "test_auc")
    for table, aggregates in aggregates_by_table.items():
        summary_df = summary_df.join(
            run.read(table).groupBy("trial_no").agg(*aggregates), "trial_no"
        )
    return summary_df
