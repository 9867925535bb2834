"""Retraining jobs that produce a new model version and its evaluation artifacts."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import astuple, dataclass
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.calls import LABELS, STRIKE, count_called
from platewise.functions.columns import lookup
from platewise.models.boosting import (
    BoostParams,
    train_classifier,
    train_classifiers,
    training_matrix,
)
from platewise.models.ensemble import TreeEnsemble
from platewise.operators.features import training_set
from platewise.operators.metrics import evaluate
from platewise.operators.scoring import predict_with_all_models
from platewise.operators.splits import stratified_split, with_random_draws
from platewise.plans.diagnostics import Diagnostics
from platewise.plans.tuning import (
    Metrics,
    Search,
    Trial,
    evaluate_model,
    record_trial,
    split_and_fit,
    tune_classifier,
)
from platewise.session import materialize, run_concurrently, create_literal_df
from platewise.sources.experiments import REFIT_TRIAL_NO
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.registry import CHALLENGER, PROD

DiagnosticsScope = Literal["none", "refit", "all"]

FULL_SEARCH = Search()


@dataclass(frozen=True)
class TrainingReport:
    """The outcome of one training run."""

    model_name: str
    model_version: int
    alias_name: str
    run_id: str
    n_rows: int
    test_rows: int
    trials: int
    best_params: BoostParams
    best_test_auc: float | None
    test_metrics: Metrics


def train_and_publish(
    lake: Lakehouse,
    search: Search = FULL_SEARCH,
    alias: str = CHALLENGER,
    silver: DataFrame | None = None,
    diagnostics: DiagnosticsScope = "refit",
) -> TrainingReport:
    """Tune on `silver` or the deployment's silver table, refit with the best hyperparameters and register the model.

    The refit uses only the training set. `alias` is set last, once the version and its run are stored and reference
    each other; no other alias changes. `diagnostics` selects the models for which `Diagnostics` tables are written.
    """
    run = lake.training_run()
    split = stratified_split(training_set(lake.pitches(silver)), seed=search.seed)
    with training_matrix(split.part("train"), split.sizes["train"]) as matrix:
        store_diagnostics = (
            None if diagnostics == "none" else Diagnostics(run, split).store
        )
        best_trial = tune_classifier(
            run,
            split,
            matrix,
            search,
            inspect=store_diagnostics if diagnostics == "all" else None,
        )
        model = train_classifier(matrix, best_trial.params, search.seed)
    refit_trial = Trial(
        REFIT_TRIAL_NO,
        best_trial.params,
        model,
        evaluate_model(model, split.part("test")),
    )
    record_trial(run, split, "test", refit_trial)
    if store_diagnostics:
        store_diagnostics(refit_trial)
    model_version = lake.registry.register(
        model,
        run.write("test_examples", REFIT_TRIAL_NO, split.part("test")),
        lake.model_name,
        run,
    )
    versions_schema = {"model_name": "string", "model_version": "int"}
    run.write(
        "versions",
        REFIT_TRIAL_NO,
        create_literal_df(
            lake.spark, [(lake.model_name, model_version.version)], versions_schema
        ),
    )
    lake.registry.set_alias(alias, model_version.version, lake.model_name)
    return TrainingReport(
        model_name=lake.model_name,
        model_version=model_version.version,
        alias_name=alias,
        run_id=run.run_id,
        n_rows=split.size("train") + split.size("test"),
        test_rows=split.size("test"),
        trials=search.trials,
        best_params=best_trial.params,
        best_test_auc=best_trial.metrics.auc,
        test_metrics=refit_trial.metrics,
    )


def retrain_and_compare(
    lake: Lakehouse, params: BoostParams, silver: DataFrame | None = None
) -> DataFrame:
    """Train a new challenger and evaluate it and the prod model, if any, on the same test set. Nothing is promoted."""
    split, model = split_and_fit(lake.pitches(silver), params)
    challenger = lake.registry.register(model, split.part("test"), lake.model_name)
    lake.registry.set_alias(CHALLENGER, challenger.version, lake.model_name)
    candidates = {CHALLENGER: (challenger, model)}
    if prod := lake.registry.find(PROD, lake.model_name):
        candidates[PROD] = prod
    models = {alias: ensemble for alias, (_, ensemble) in candidates.items()}
    versions = {
        alias: model_version.version for alias, (model_version, _) in candidates.items()
    }
    scored_df = predict_with_all_models(
        split.part("test"), models, "alias_name", ["is_strike"]
    )
    return evaluate(scored_df, ["alias_name"]).select(
        "alias_name",
        lookup("alias_name", versions).alias("model_version"),
        F.col("examples").alias("test_rows"),
        F.col("positives").alias("test_strikes"),
        F.col("auc").alias("test_auc"),
        F.col("log_loss").alias("test_logloss"),
        F.col("brier").alias("test_brier"),
        F.col("accuracy").alias("test_accuracy"),
    )


def retraining_backtest(
    silver: DataFrame, params: BoostParams, parallelism: int = 4
) -> DataFrame:
    """Run an expanding-window backtest: for each quarter, evaluate a model trained on all earlier pitches.

    Quarters whose training data is missing a class are skipped, as are pitches without a date.
    """
    dated_df = training_set(silver).filter(F.isnotnull("game_date"))
    examples = materialize(with_random_draws(dated_df))
    quarter = F.trunc("game_date", "quarter")
    quarterly_counts_df = examples.groupBy(quarter).agg(*map(count_called, LABELS))
    spark = silver.sparkSession

    def run_folds(
        batch: Sequence[tuple[date, dict[int, int], dict[int, int]]],
    ) -> list[tuple]:
        def evaluate_fold(index: int, model: TreeEnsemble) -> tuple:
            start, train_counts, test_counts = batch[index]
            metrics = evaluate_model(model, examples.filter(quarter == start))
            return (
                start,
                sum(train_counts.values()),
                sum(test_counts.values()),
                test_counts[STRIKE],
                *astuple(metrics),
            )

        with ExitStack() as stack:
            matrix_contexts = (
                training_matrix(examples.filter(quarter < start), train_counts)
                for start, train_counts, _ in batch
            )
            matrices = run_concurrently(
                spark,
                [partial(stack.enter_context, context) for context in matrix_contexts],
                parallelism,
            )
            return train_classifiers(
                spark,
                [(matrix, params) for matrix in matrices],
                evaluate_fold,
                parallelism=parallelism,
            )

    folds = []
    train_counts = dict.fromkeys(LABELS, 0)
    for start, *label_counts in sorted(quarterly_counts_df.collect()):
        test_counts = dict(zip(LABELS, label_counts, strict=True))
        if all(train_counts.values()):
            folds.append((start, train_counts, test_counts))
        train_counts = {
            label: train_counts[label] + test_counts[label] for label in LABELS
        }
    schema = {
        "quarter_start": "date",
        "train_rows": "bigint",
        "test_rows": "bigint",
        "test_strikes": "bigint",
    }
    batches = (
        folds[offset : offset + parallelism]
        for offset in range(0, len(folds), parallelism)
    )
    return create_literal_df(
        spark,
        [row for batch in batches for row in run_folds(batch)],
        {**schema, **Metrics.columns("test")},
    )
