"""Tests that models trained on a season learn the strike zone, evaluated on held-out pitches."""

import math

import pytest

from platewise.models.boosting import BoostParams
from platewise.plans.tuning import Search
from platewise.queries import end_to_end, end_to_end_sql, features, silver_sql, training
from platewise.queries.common_sql import LABEL
from platewise.schema import FEATURES, PITCH_KEY
from platewise.sources.snapshot import Snapshot
from tests.builders import values
from tests.by_hand import pairwise_auc
from tests.comparison import assert_same_rows, run_duckdb_query

MIN_AUC = 0.92
MIN_ACCURACY = 0.84

# A small model is enough to learn the strike zone. The first test covers the default of 300 trees.
SMALL_MODEL_PARAMS = BoostParams(n_estimators=10, max_depth=4, learning_rate=0.3)
SMALL_SEARCH = Search(trials=2, n_estimators=(6, 10))


@pytest.fixture(scope="module")
def sizes(spark, medium_snapshot):
    return (
        features.class_weights(spark, medium_snapshot)
        .selectExpr(
            "sum(train_rows) AS train",
            "sum(test_rows) AS test",
            "sum(test_rows * is_strike) AS test_strikes",
        )
        .first()
    )


@pytest.fixture(scope="module")
def versions(spark, medium_snapshot):
    return (
        Snapshot(spark, medium_snapshot)
        .registry.status()
        .where("model_name = 'strike_predictor'")
        .first()
    )


def test_default_model_meets_quality_thresholds(spark, medium_snapshot):
    scored_df = training.fit_strike_classifier(spark, medium_snapshot)
    split_df = features.stratified_split(spark, medium_snapshot)
    assert_same_rows(scored_df.drop("strike_probability").toArrow(), split_df.toArrow())
    scored_pdf = scored_df.toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert scored_pdf.strike_probability.between(0, 1).all()
    assert pairwise_auc(test_pdf.is_strike, test_pdf.strike_probability) >= MIN_AUC
    assert (
        (test_pdf.strike_probability >= 0.5) == test_pdf.is_strike
    ).mean() >= MIN_ACCURACY


def test_training_job_registers_accurate_challenger(
    spark, medium_snapshot, sizes, versions
):
    (row,) = training.train_strike_model(spark, medium_snapshot, SMALL_SEARCH).collect()
    assert row[:4] == (
        "strike_predictor",
        versions.latest_version + 1,
        "challenger",
        versions.prod_version,
    )
    assert (row.n_rows, row.test_rows) == (sizes.train + sizes.test, sizes.test)
    assert row.test_auc == pytest.approx(row.best_test_auc, abs=0.01)
    assert row.test_auc >= MIN_AUC and row.test_accuracy >= MIN_ACCURACY


def test_each_model_version_has_its_own_metrics_and_artifacts(
    spark, medium_snapshot, sizes
):
    challenger, prod = rows = sorted(
        training.model_version_evidence(spark, medium_snapshot, SMALL_SEARCH).collect()
    )
    assert (challenger[:2], prod[:2]) == (
        ("challenger", 2),
        ("prod", 1),
    ) and challenger.run_id != prod.run_id
    assert prod.n_rows < challenger.n_rows == sizes.train + sizes.test
    for row in rows:
        assert row.calibration_pitches == row.test_rows == math.ceil(row.n_rows / 4)
        assert (row.attribution_values, row.zone_points) == (
            row.test_rows * len(FEATURES),
            3600,
        )
        assert row.reloaded_auc == pytest.approx(row.test_auc, abs=1e-9)
        assert row.test_auc >= MIN_AUC and row.top_feature.startswith("plate_loc")


def test_search_selects_trial_with_highest_auc(spark, medium_snapshot, sizes):
    trials = sorted(
        training.tune_strike_classifier(spark, medium_snapshot, SMALL_SEARCH).collect()
    )
    (best,) = (trial for trial in trials if trial.is_best)
    assert best.test_auc == max(trial.test_auc for trial in trials) >= MIN_AUC
    for trial, candidate in zip(trials, SMALL_SEARCH.candidates(), strict=True):
        assert vars(candidate).items() <= trial.asDict().items()
        assert (trial.reg_lambda, trial.train_rows, trial.test_rows) == (
            None,
            sizes.train,
            sizes.test,
        )


def test_search_with_validation_split_selects_by_validation_auc(
    spark, medium_snapshot, sizes
):
    trials = training.tune_with_validation(
        spark, medium_snapshot, SMALL_SEARCH
    ).collect()
    (best,) = (trial for trial in trials if trial.is_best or trial.test_auc is not None)
    assert best.validation_auc == max(trial.validation_auc for trial in trials)
    assert best.test_auc >= MIN_AUC
    val_size = math.ceil(sizes.train / 4)
    assert (best.train_rows, best.validation_rows, best.test_rows) == (
        sizes.train - val_size,
        val_size,
        sizes.test,
    )


def test_every_trial_has_diagnostics(spark, medium_snapshot, sizes):
    summary_df = training.trial_diagnostics(spark, medium_snapshot, SMALL_SEARCH)
    actual = values(
        summary_df,
        "trial_no",
        "attribution_rows",
        "zone_points",
        "top_feature LIKE 'plate_loc%'",
    )
    assert actual == [
        (trial_no, sizes.test * len(FEATURES), 3600, True) for trial_no in range(2)
    ]


def test_calibration(spark, medium_snapshot, sizes):
    curve = (
        training.learned_calibration(spark, medium_snapshot, SMALL_MODEL_PARAMS)
        .toPandas()
        .sort_values("bin")
    )
    assert (curve.pitches.sum(), curve.called_strikes.sum()) == (
        sizes.test,
        sizes.test_strikes,
    )
    assert (curve.mean_predicted.diff().dropna() > 0).all()
    first_bin_rate, *_, last_bin_rate = curve[curve.pitches >= 50].observed_rate
    assert first_bin_rate <= 0.1 and last_bin_rate >= 0.8


def test_plate_location_has_highest_feature_importance(spark, medium_snapshot, sizes):
    ranking = (
        training.learned_importance(spark, medium_snapshot, SMALL_MODEL_PARAMS)
        .orderBy("importance_rank")
        .collect()
    )
    first, second, *_ = ranking
    assert {first.feature, second.feature} == {"plate_loc_height", "plate_loc_side"}
    assert (len(ranking), first.test_rows) == (len(FEATURES), sizes.test)
    assert first.base_value + sum(row.mean_shap for row in ranking) == pytest.approx(
        first.mean_margin, abs=1e-9
    )


def test_learned_zone_approximates_nominal_zone(spark, medium_snapshot):
    grid = training.learned_zone_surface(
        spark, medium_snapshot, SMALL_MODEL_PARAMS
    ).toPandas()
    predicted_strike = grid.strike_probability >= 0.5
    far_from_zone = (grid.plate_loc_side.abs() > 1.5) | ~grid.plate_loc_height.between(
        0.75, 4.25
    )
    assert len(grid) == 3600
    assert (
        predicted_strike[grid.in_nominal_zone].mean() >= 0.85
        and predicted_strike[far_from_zone].mean() <= 0.05
    )


def test_backtest(spark, medium_snapshot):
    dates = [
        game_date
        for (game_date,) in values(
            features.training_set(spark, medium_snapshot), "game_date"
        )
        if game_date
    ]
    quarters = sorted(
        training.retraining_backtest(
            spark, medium_snapshot, SMALL_MODEL_PARAMS
        ).collect()
    )
    assert all(
        row.train_rows == sum(game_date < row.quarter_start for game_date in dates)
        for row in quarters
    )
    assert quarters[0].train_rows + sum(row.test_rows for row in quarters) == len(dates)
    assert (
        min(
            row.test_auc
            for row in quarters
            if row.train_rows >= 1500 and row.test_rows >= 500
        )
        >= MIN_AUC
    )


def test_challenger_and_prod_are_compared_on_same_test_set(
    spark, medium_snapshot, versions
):
    challenger, prod = sorted(
        training.retrain_and_compare(
            spark, medium_snapshot, SMALL_MODEL_PARAMS
        ).collect()
    )
    assert (challenger[:2], prod[:2]) == (
        ("challenger", versions.latest_version + 1),
        ("prod", versions.prod_version),
    )
    assert (challenger.test_rows, challenger.test_strikes) == (
        prod.test_rows,
        prod.test_strikes,
    )
    assert min(challenger.test_auc, prod.test_auc) >= MIN_AUC


def test_model_trained_from_bronze_agrees_with_umpire_calls(spark, medium_snapshot):
    (row,) = training.bronze_to_umpire_agreement(
        spark, medium_snapshot, SMALL_MODEL_PARAMS
    ).collect()
    query = f"SELECT count({LABEL}), round(avg({LABEL}), 3) FROM ({silver_sql.TRANSFORM_TO_SILVER})"
    (expected,) = run_duckdb_query(query, medium_snapshot).to_pylist()
    assert [row.taken_pitches, row.strike_rate] == list(expected.values())
    assert (
        row.accuracy >= MIN_ACCURACY
        and abs(row.avg_pred_prob - row.strike_rate) <= 0.15
    )


def test_cold_start(spark, medium_snapshot):
    gold_df = end_to_end.landing_to_gold_cold_start(
        spark, medium_snapshot, SMALL_SEARCH
    )
    model_independent_cols = [*PITCH_KEY, "pitch_call", "actual_is_strike"]
    warm_start_gold = run_duckdb_query(end_to_end_sql.LANDING_TO_GOLD, medium_snapshot)
    assert_same_rows(
        gold_df.select(model_independent_cols).toArrow(),
        warm_start_gold.select(model_independent_cols),
    )
    gold_pdf = gold_df.toPandas()
    labeled_pdf = gold_pdf.dropna(subset="actual_is_strike")
    assert (
        set(gold_pdf.model_version) == {"1"}
        and gold_pdf.strike_probability.between(0, 1).all()
    )
    assert (
        pairwise_auc(labeled_pdf.actual_is_strike, labeled_pdf.strike_probability)
        >= 0.9
    )
