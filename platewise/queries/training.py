"""Queries that train, tune, inspect and compare new models.

Training data is never downsampled. Single fits use the library's default hyperparameters. Searches use the same
ranges as the jobs but default to fewer trials and trees, since the full search takes tens of thousands of passes.
Pass `Search()` to run the full search.
"""

from dataclasses import astuple
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.models.boosting import BoostParams, training_matrix
from platewise.operators.attribution import (
    importance_ranking,
    coalesce_for_attribution,
    tree_attributions,
)
from platewise.operators.calibration import calibration_curve
from platewise.operators.features import training_set
from platewise.operators.gold_reports import umpire_agreement
from platewise.operators.merging import newest
from platewise.operators.projection import accepted_records
from platewise.operators.scoring import predict_proba
from platewise.operators.splits import stratified_split
from platewise.operators.zone import typical_pitch, zone_surface
from platewise.plans import training
from platewise.plans.diagnostics import Diagnostics, summarize_diagnostics
from platewise.plans.evidence import load_model_evaluation
from platewise.plans.tuning import (
    Metrics,
    Search,
    evaluate_model,
    search_on_test,
    search_on_validation,
    split_and_fit,
    tune_classifier,
)
from platewise.schema import BOOSTING_PARAMETERS, FEATURES, PITCH_KEY
from platewise.session import materialize, create_literal_df, ensure_min_partitions
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.registry import CHALLENGER, PROD, ModelRegistry
from platewise.sources.snapshot import Snapshot

SHORT_SEARCH = Search(trials=3, n_estimators=(100, 100))

_MODEL_INPUTS = ("pitch_call", *FEATURES)


def train_strike_model(
    spark: SparkSession, folder: str, search: Search = SHORT_SEARCH
) -> DataFrame:
    """Tune, refit and evaluate a classifier, register it as challenger in a registry copy, and return a summary row."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse(registry="copied")
    report = training.train_and_publish(
        lake, search, silver=snapshot.table("silver_pitches")
    )
    prod_version = lake.registry.aliases(lake.model_name).get(PROD)
    summary = {
        ("model_name", "string"): report.model_name,
        ("model_version", "int"): report.model_version,
        ("alias_name", "string"): report.alias_name,
        ("prod_version", "int"): prod_version.version if prod_version else None,
        ("n_rows", "bigint"): report.n_rows,
        ("test_rows", "bigint"): report.test_rows,
        ("trials", "int"): report.trials,
        ("best_test_auc", "double"): report.best_test_auc,
        **dict(
            zip(
                Metrics.columns("test").items(),
                astuple(report.test_metrics),
                strict=True,
            )
        ),
    }
    return create_literal_df(spark, [list(summary.values())], dict(summary.keys()))


def _model_provenance_row(registry: ModelRegistry, alias: str) -> tuple:
    evaluation = load_model_evaluation(registry, alias)
    diagnostics = evaluation.diagnostics
    return (
        *(
            alias,
            evaluation.version.version,
            evaluation.run_id,
            *astuple(evaluation.params),
            None,
        ),
        *(evaluation.n_rows, evaluation.test_rows, *astuple(evaluation.test_metrics)),
        *diagnostics["calibration"].select(F.sum("examples")).first(),
        diagnostics["attributions"].count(),
        diagnostics["zone_surface"].count(),
        *diagnostics["importance"]
        .select(F.min_by("feature", "importance_rank"))
        .first(),
        evaluate_model(
            registry.load([evaluation.version])[evaluation.version],
            evaluation.test_examples,
        ).auc,
    )


def model_version_evidence(
    spark: SparkSession,
    folder: str,
    search: Search = SHORT_SEARCH,
    first_run_at: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Train prod on early-season data and a challenger on all data, then load their evaluation results by alias."""
    silver_df = Snapshot(spark, folder).table("silver_pitches")
    lake = Lakehouse.scratch(spark)
    training.train_and_publish(
        lake,
        search,
        PROD,
        silver_df.filter(F.col("silver_processed_time") < first_run_at),
    )
    training.train_and_publish(lake, search, CHALLENGER, silver_df)
    schema = {
        **{"alias_name": "string", "model_version": "int", "run_id": "string"},
        **BOOSTING_PARAMETERS,
        **dict.fromkeys(("n_rows", "test_rows"), "bigint"),
        **Metrics.columns("test"),
        **dict.fromkeys(
            ("calibration_pitches", "attribution_values", "zone_points"), "bigint"
        ),
        **{"top_feature": "string", "reloaded_auc": "double"},
    }
    return create_literal_df(
        spark,
        [_model_provenance_row(lake.registry, alias) for alias in (PROD, CHALLENGER)],
        schema,
    )


def fit_strike_classifier(
    spark: SparkSession, folder: str, params: BoostParams = BoostParams()
) -> DataFrame:
    """Fit, save and reload a classifier, and return its strike probability for every training and test pitch."""
    split, model = split_and_fit(
        Snapshot(spark, folder).table("silver_pitches"), params
    )
    registry = Lakehouse.scratch(spark).registry
    version = registry.register(model, split.part("test"))
    scores_df = predict_proba(split.rows, registry.load([version])[version])
    return scores_df.select(*PITCH_KEY, "is_strike", "split", "strike_probability")


def tune_strike_classifier(
    spark: SparkSession, folder: str, search: Search = SHORT_SEARCH
) -> DataFrame:
    """Tune the boosting hyperparameters to maximize test AUC and report every trial."""
    run = Lakehouse.scratch(spark).training_run()
    return search_on_test(run, Snapshot(spark, folder).table("silver_pitches"), search)


def tune_with_validation(
    spark: SparkSession, folder: str, search: Search = SHORT_SEARCH
) -> DataFrame:
    """Tune on a separate validation split and report test AUC for the best trial only."""
    run = Lakehouse.scratch(spark).training_run()
    trials_df = search_on_validation(
        run, Snapshot(spark, folder).table("silver_pitches"), search
    )
    param_columns = ("n_estimators", "max_depth", "learning_rate")
    size_columns = ("train_rows", "validation_rows", "test_rows")
    return trials_df.select(
        "trial_no",
        *param_columns,
        *size_columns,
        "validation_auc",
        "is_best",
        "test_auc"
    )


def trial_diagnostics(
    spark: SparkSession, folder: str, search: Search = SHORT_SEARCH
) -> DataFrame:
    """Save each trial's calibration, attributions, feature importance and zone surface; return one row per trial."""
    run = Lakehouse.scratch(spark).training_run()
    split = stratified_split(
        training_set(Snapshot(spark, folder).table("silver_pitches")), seed=search.seed
    )
    with training_matrix(split.part("train"), split.sizes["train"]) as matrix:
        tune_classifier(
            run, split, matrix, search, inspect=Diagnostics(run, split).store
        )
    return summarize_diagnostics(run)


def learned_calibration(
    spark: SparkSession, folder: str, params: BoostParams = BoostParams()
) -> DataFrame:
    """Fit a classifier and return its calibration curve on the test split."""
    split, model = split_and_fit(
        Snapshot(spark, folder).table("silver_pitches"), params
    )
    scores_df = materialize(
        predict_proba(split.part("test"), model).select(
            "split", "is_strike", "strike_probability"
        )
    )
    return calibration_curve(scores_df, ["split"]).select(
        "bin",
        F.col("examples").alias("pitches"),
        "called_strikes",
        "mean_predicted",
        "observed_rate",
        F.lit(split.size("test")).cast("bigint").alias("test_rows"),
    )


def learned_importance(
    spark: SparkSession, folder: str, params: BoostParams = BoostParams()
) -> DataFrame:
    """Fit a classifier and rank its features on the test split, including the mean margin to check SHAP additivity."""
    split, model = split_and_fit(
        Snapshot(spark, folder).table("silver_pitches"), params
    )
    test_df = split.part("test")
    (mean_margin,) = predict_proba(test_df, model).agg(F.avg("margin")).first()
    return importance_ranking(
        tree_attributions(coalesce_for_attribution(test_df, split.size("test")), model)
    ).select(
        "feature",
        "mean_abs_shap",
        "mean_shap",
        "importance_rank",
        F.col("pitches").alias("test_rows"),
        F.lit(model.expected_margin()).alias("base_value"),
        F.lit(mean_margin).alias("mean_margin"),
    )


def learned_zone_surface(
    spark: SparkSession, folder: str, params: BoostParams = BoostParams()
) -> DataFrame:
    """Fit a classifier and return its strike zone surface, with non-location features at their training medians."""
    split, model = split_and_fit(
        Snapshot(spark, folder).table("silver_pitches"), params
    )
    return zone_surface(typical_pitch(split.part("train")), model)


def retraining_backtest(
    spark: SparkSession, folder: str, params: BoostParams = BoostParams()
) -> DataFrame:
    """Backtest quarterly retraining by fitting a model at the start of each quarter and evaluating on that quarter."""
    return training.retraining_backtest(
        Snapshot(spark, folder).table("silver_pitches"), params
    )


def retrain_and_compare(
    spark: SparkSession, folder: str, params: BoostParams = BoostParams()
) -> DataFrame:
    """Retrain on corrected silver data and compare the new challenger with prod on the same held-out pitches."""
    snapshot = Snapshot(spark, folder)
    latest_df = newest(snapshot.silver_editions(), keep=_MODEL_INPUTS)
    return training.retrain_and_compare(
        snapshot.lakehouse(registry="copied"), params, latest_df
    )


def bronze_to_umpire_agreement(
    spark: SparkSession, folder: str, params: BoostParams = BoostParams()
) -> DataFrame:
    """Train a model from bronze records in a single batch and report its agreement rate with umpire calls."""
    valid_df = accepted_records(
        ensure_min_partitions(Snapshot(spark, folder).table("bronze_records"))
    )
    pitches_df = materialize(newest(valid_df, keep=_MODEL_INPUTS))
    _, model = split_and_fit(pitches_df, params)
    return umpire_agreement(predict_proba(pitches_df, model))
