"""Tests for model fitting, tuning and publishing, using synthetic pitches labeled by a known rule."""

import math
import random
from dataclasses import asdict, replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.ml.functions import vector_to_array

from platewise.errors import MissingClassError, ModelNotFoundError
from platewise.models.boosting import (
    BoostParams,
    encoded_features,
    export_trees,
    fit_booster,
    training_matrix,
)
from platewise.operators.features import training_set
from platewise.operators.scoring import predict_proba
from platewise.operators.splits import count_labels, with_random_draws
from platewise.plans.evidence import DIAGNOSTIC_TABLES, load_model_evaluation
from platewise.plans.replay import InjectedFailure
from platewise.plans.training import (
    retrain_and_compare,
    retraining_backtest,
    train_and_publish,
)
from platewise.plans.tuning import (
    Metrics,
    Search,
    Trial,
    select_best_trial,
    evaluate_model,
    split_and_fit,
)
from platewise.schema import FEATURES
from platewise.sources.experiments import REFIT_TRIAL_NO
from platewise.sources.registry import ModelRegistry
from tests.builders import pitch, register_constant_model, table, values

QUICK_FIT_PARAMS = BoostParams(n_estimators=3, max_depth=4, learning_rate=0.5)
QUICK_SEARCH = Search(trials=2, n_estimators=(2, 3), max_depth=(3, 4))


def generate_pitches(count=600):
    """Generate pitches labeled as strikes when low or missing a spin rate, a signal that imputation would erase."""
    rng, rows = random.Random(1), []
    for pitch_no in range(count):
        height = rng.choice([-math.inf, 1.0, 3.0, 4.0, 5.0, 1e300, math.inf])
        spin = rng.choice([None, math.nan, 1800.0, 2000.0, 2100.0, 2200.0, 2400.0])
        call = (
            "StrikeCalled"
            if height < 2 or spin is None or math.isnan(spin)
            else "BallCalled"
        )
        rows.append(
            pitch(
                pitch_no,
                plate_loc_height=height,
                spin_rate=spin,
                pfx_x=rng.random(),
                pitch_call=call,
            )
        )
    return rows


@pytest.fixture(scope="module")
def silver(spark):
    return table(spark, generate_pitches())


def test_exported_trees_match_booster_predictions(spark, awkward):
    examples_df = training_set(awkward.silver_editions())
    with training_matrix(
        with_random_draws(examples_df), count_labels(examples_df)
    ) as matrix:
        class_weight_sums = [
            total for _, total in values(matrix.rows.groupBy("label").sum("weight"))
        ]
        booster = fit_booster(
            matrix,
            replace(QUICK_FIT_PARAMS, subsample=0.8, colsample_bytree=0.7, gamma=0.1),
        )
    assert class_weight_sums == pytest.approx([matrix.total_weight / 2] * 2)
    encoded_df = examples_df.withColumn("features", encoded_features(matrix.doubled))
    expected_df = booster.transform(encoded_df).select(
        *FEATURES, vector_to_array("probability")[1].alias("learned")
    )
    scored_df = predict_proba(expected_df, export_trees(spark, booster, matrix.doubled))
    assert values(
        scored_df,
        "max(abs(learned - strike_probability)) < 1e-12",
        "std(learned) > 0.1",
    ) == [(True, True)]


def test_fit_learns_missing_value_splits_from_training_rows_only(silver):
    split, model = split_and_fit(silver, QUICK_FIT_PARAMS)
    assert evaluate_model(model, split.part("test")).accuracy == 1
    assert set(model.cover[model.roots]) == {split.size("train")} == {450}


def test_fit_is_independent_of_input_partitioning(silver):
    params = replace(QUICK_FIT_PARAMS, subsample=0.7, colsample_bytree=0.6)
    (_, first), (_, second) = (
        split_and_fit(df, params) for df in (silver, silver.repartition(5, "pfx_x"))
    )
    assert first.nodes() == second.nodes()


def test_search_candidates_cover_each_range_and_are_deterministic_per_seed():
    search = Search()
    candidates = [asdict(candidate) for candidate in search.candidates()]
    assert len(candidates) == 30
    assert search.candidates() == Search().candidates() != Search(seed=1).candidates()
    for name in candidates[0]:
        (low, high), samples = getattr(search, name), [
            candidate[name] for candidate in candidates
        ]
        assert (
            low <= min(samples) <= low + (high - low) / 8
            and high - (high - low) / 8 <= max(samples) <= high
        )
    assert (
        sum(
            candidate["learning_rate"] < math.sqrt(0.01 * 0.3)
            for candidate in candidates
        )
        == 15
    )
    with pytest.raises(ValueError, match="two trials"):
        Search(trials=1)


def test_select_best_trial_breaks_ties_by_lowest_trial_number():
    trials = [
        Trial(i, QUICK_FIT_PARAMS, None, Metrics(auc, 0, 0, 0))
        for i, auc in enumerate([None, 0.8, 0.9, 0.9])
    ]
    assert select_best_trial(trials[::-1]).trial_no == 2


def test_training_saves_evaluation_artifacts_and_preserves_prod_alias(lake, silver):
    register_constant_model(lake, 1.0)
    lake.silver.overwrite(silver)
    report = train_and_publish(lake, QUICK_SEARCH)
    assert {
        alias: entry.version for alias, entry in lake.registry.aliases().items()
    } == {"prod": 1, "challenger": 2}
    assert (report.model_version, report.n_rows, report.test_rows) == (2, 600, 150)

    run = lake.training_run(report.run_id)
    aucs = dict(values(run.read("trials"), "trial_no", "test_auc"))
    assert aucs.keys() == {REFIT_TRIAL_NO, 0, 1}
    assert (
        aucs[REFIT_TRIAL_NO]
        == max(aucs[0], aucs[1])
        == report.best_test_auc
        == report.test_metrics.auc
    )
    row_counts = {
        name: run.read(name).count()
        for name in ("attributions", "importance", "zone_surface")
    }
    assert row_counts == {
        "attributions": 150 * 19,
        "importance": 19,
        "zone_surface": 3600,
    }
    assert values(run.read("calibration"), "sum(examples)") == [(150,)]
    assert (
        Path(run.path("reports", REFIT_TRIAL_NO), "importance.csv")
        .read_text()
        .startswith("feature,mean_abs_shap\n")
    )

    split, _ = split_and_fit(silver, report.best_params)
    _, loaded_model = lake.registry.require("challenger")
    assert asdict(evaluate_model(loaded_model, split.part("test"))) == pytest.approx(
        asdict(report.test_metrics)
    )


def test_loads_model_evaluation_by_alias(spark, lake, silver):
    report = train_and_publish(lake, QUICK_SEARCH, silver=silver)
    lake.registry.promote_challenger()
    register_constant_model(lake, 1.0, "challenger")

    registry = ModelRegistry(spark.newSession(), lake.registry.folder)
    result = load_model_evaluation(registry, "prod")
    assert (result.run_id, result.params, result.test_metrics) == (
        report.run_id,
        report.best_params,
        report.test_metrics,
    )
    assert tuple(result.diagnostics) == DIAGNOSTIC_TABLES
    assert (
        result.n_rows,
        result.test_examples.count(),
        result.diagnostics["zone_surface"].count(),
    ) == (600, 150, 3600)
    assert values(
        lake.training_run(report.run_id).read("versions"), "model_version"
    ) == [(1,)]
    for alias, message in (
        ("challenger", "not registered by a training run"),
        ("other", "names no version"),
    ):
        with pytest.raises(ModelNotFoundError, match=message):
            load_model_evaluation(registry, alias)


@pytest.mark.parametrize(
    "calls", [[], ["BallCalled"] * 8, ["StrikeCalled", "BallCalled"]]
)
def test_training_raises_when_a_class_is_missing(spark, lake, calls):
    silver_df = table(
        spark, [pitch(pitch_no, pitch_call=call) for pitch_no, call in enumerate(calls)]
    )
    with pytest.raises(MissingClassError, match="both classes"):
        train_and_publish(lake, QUICK_SEARCH, silver=silver_df)
    assert lake.registry.versions() == []


def test_failed_model_save_registers_no_version_or_alias(lake, silver, monkeypatch):
    def inject_failure(*_):
        raise InjectedFailure

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(ModelRegistry, "_artifacts", inject_failure)
        retrain_and_compare(lake, QUICK_FIT_PARAMS, silver)
    assert (lake.registry.versions(), lake.registry.aliases()) == ([], {})
    assert register_constant_model(lake, 1.0) == 1
    assert lake.registry.require()[1].nodes().num_rows == 1


def test_backtest_does_not_leak_test_quarter_into_training(spark):
    def make_pitches(month, strike_height):
        calls = {
            height: "StrikeCalled" if height == strike_height else "BallCalled"
            for height in (1.0, 3.0)
        }
        game_date = date(2024, month, 1) if month else None
        return [
            pitch(1, game_date=game_date, plate_loc_height=height, pitch_call=call)
            for height, call in calls.items()
        ]

    rows = (
        make_pitches(1, None)
        + make_pitches(4, 1.0) * 10
        + make_pitches(10, 3.0) * 100
        + make_pitches(None, 3.0) * 100
    )
    result_df = retraining_backtest(table(spark, rows), QUICK_FIT_PARAMS)
    assert values(
        result_df, "quarter_start", "train_rows", "test_rows", "test_auc"
    ) == [(date(2024, 10, 1), 22, 200, 0)]
