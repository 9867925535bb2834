"""Hyperparameter tuning: fit and compare candidate models on one shared split."""

import logging
import math
import random
import threading
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.models.boosting import (
    BoostParams,
    TrainingMatrix,
    train_classifier,
    train_classifiers,
    training_matrix,
)
from platewise.models.ensemble import TreeEnsemble
from platewise.operators.features import training_set
from platewise.operators.metrics import evaluate
from platewise.operators.scoring import predict_proba
from platewise.operators.splits import DEFAULT_SEED, Split, stratified_split
from platewise.schema import BOOSTING_PARAMETERS, Columns
from platewise.session import create_literal_df
from platewise.sources.experiments import TrainingRun

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Search:
    """Settings for a reproducible hyperparameter search: trial count, parallelism, seed and parameter ranges."""

    trials: int = 30
    parallelism: int = 4
    seed: int = DEFAULT_SEED
    n_estimators: tuple[int, int] = (100, 600)
    max_depth: tuple[int, int] = (3, 10)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    subsample: tuple[float, float] = (0.6, 1.0)
    colsample_bytree: tuple[float, float] = (0.6, 1.0)
    min_child_weight: tuple[int, int] = (1, 10)
    gamma: tuple[float, float] = (0.0, 5.0)

    def __post_init__(self) -> None:
        if self.trials < 2:
            raise ValueError("A search needs at least two trials.")

    def candidates(self) -> list[BoostParams]:
        """Generate candidates by Latin hypercube sampling: each range has one stratum per trial, sampled exactly once.

        No candidate depends on another's result, so trials can run in parallel. The learning rate is sampled on a
        log scale.
        """
        rng = random.Random(self.seed)

        def sample_floats(low: float, high: float) -> list[float]:
            strata = rng.sample(range(self.trials), self.trials)
            return [
                low + (high - low) * (stratum + rng.random()) / self.trials
                for stratum in strata
            ]

        def sample_ints(low: int, high: int) -> list[int]:
            return [math.floor(value) for value in sample_floats(low, high + 1)]

        samples = {
            "n_estimators": sample_ints(*self.n_estimators),
            "max_depth": sample_ints(*self.max_depth),
            "learning_rate": [
                math.exp(value)
                for value in sample_floats(*map(math.log, self.learning_rate))
            ],
            "subsample": sample_floats(*self.subsample),
            "colsample_bytree": sample_floats(*self.colsample_bytree),
            "min_child_weight": sample_ints(*self.min_child_weight),
            "gamma": sample_floats(*self.gamma),
        }
        return [
            BoostParams(**{name: values[n] for name, values in samples.items()})
            for n in range(self.trials)
        ]


@dataclass(frozen=True)
class Metrics:
    """A model's evaluation metrics on a holdout set. The AUC is None if the set is missing a class."""

    auc: float | None
    log_loss: float | None
    brier: float | None
    accuracy: float | None

    @staticmethod
    def columns(split_name: str) -> Columns:
        """Return the schema of the stored metric columns for the named split."""
        return {
            f"{split_name}_{metric}": "double"
            for metric in ("auc", "logloss", "brier", "accuracy")
        }


@dataclass(frozen=True)
class Trial:
    """A fitted candidate model with its hyperparameters and metrics."""

    trial_no: int
    params: BoostParams
    model: TreeEnsemble
    metrics: Metrics


def evaluate_model(model: TreeEnsemble, examples: DataFrame) -> Metrics:
    """Score the examples and compute all four metrics in one pass."""
    summary = evaluate(predict_proba(examples, model), []).first()
    return Metrics(summary.auc, summary.log_loss, summary.brier, summary.accuracy)


def split_and_fit(
    silver: DataFrame, params: BoostParams, seed: int = DEFAULT_SEED
) -> tuple[Split, TreeEnsemble]:
    """Split the taken pitches 75/25 and fit one model on the training set."""
    split = stratified_split(training_set(silver), seed=seed)
    with training_matrix(split.part("train"), split.sizes["train"]) as matrix:
        return split, train_classifier(matrix, params, seed)


def record_trial(
    run: TrainingRun, split: Split, eval_split_name: str, trial: Trial
) -> None:
    """Write a trial's hyperparameters and its metrics on `eval_split_name` to the `trials` table.

    `reg_lambda` is null because the learner has no such parameter.
    """
    schema = {
        **BOOSTING_PARAMETERS,
        "train_rows": "bigint",
        f"{eval_split_name}_rows": "bigint",
        **Metrics.columns(eval_split_name),
    }
    row = (
        *astuple(trial.params),
        None,
        split.size("train"),
        split.size(eval_split_name),
        *astuple(trial.metrics),
    )
    run.write("trials", trial.trial_no, create_literal_df(run.spark, [row], schema))
    _log.info(
        "Run %s, trial %d: %s with %s",
        run.run_id,
        trial.trial_no,
        trial.metrics,
        trial.params,
    )


def tune_classifier(
    run: TrainingRun,
    split: Split,
    matrix: TrainingMatrix,
    search: Search,
    eval_split_name: str = "test",
    inspect: Callable[[Trial], None] | None = None,
) -> Trial:
    """Fit every candidate on `matrix`, evaluate it on `eval_split_name` and return the best trial.

    Each trial is recorded and passed to `inspect` as it finishes. Only the best model so far is kept in memory.
    """
    current_best: list[Trial] = []
    lock = threading.Lock()
    # Schedule the most expensive fits first to avoid stragglers.
    candidates_by_cost = sorted(
        enumerate(search.candidates()),
        key=lambda trial: -trial[1].n_estimators * trial[1].max_depth,
    )

    def evaluate_trial(index: int, model: TreeEnsemble) -> None:
        trial = Trial(
            *candidates_by_cost[index],
            model,
            evaluate_model(model, split.part(eval_split_name)),
        )
        record_trial(run, split, eval_split_name, trial)
        if inspect:
            inspect(trial)
        with lock:
            current_best[:] = [select_best_trial([*current_best, trial])]

    train_classifiers(
        run.spark,
        [(matrix, params) for _, params in candidates_by_cost],
        evaluate_trial,
        search.seed,
        search.parallelism,
    )
    return current_best[0]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest AUC, breaking ties by lowest trial number."""
    return min(trials, key=lambda trial: (-(trial.metrics.auc or 0), trial.trial_no))


def search_on_test(run: TrainingRun, silver: DataFrame, search: Search) -> DataFrame:
    """Tune for the best test AUC and return the recorded trials with an `is_best` flag."""
    split = stratified_split(training_set(silver), seed=search.seed)
    with training_matrix(split.part("train"), split.sizes["train"]) as matrix:
        best_trial = tune_classifier(run, split, matrix, search)
    return run.read("trials").withColumn(
        "is_best", F.col("trial_no") == best_trial.trial_no
    )


def search_on_validation(
    run: TrainingRun, silver: DataFrame, search: Search
) -> DataFrame:
    """Tune on a validation set and test only the best trial, so that its `test_auc` is free of selection bias."""
    split = stratified_split(
        training_set(silver), ("test", "validation"), seed=search.seed
    )
    with training_matrix(split.part("train"), split.sizes["train"]) as matrix:
        best_trial = tune_classifier(run, split, matrix, search, "validation")
    test_auc = evaluate_model(best_trial.model, split.part("test")).auc
    is_best = F.col("trial_no") == best_trial.trial_no
    return run.read("trials").withColumns(
        {
            "test_rows": F.lit(split.size("test")).cast("bigint"),
            "is_best": is_best,
            "test_auc": F.when(is_best, test_auc).cast("double"),
        }
    )
