"""Tests that sketch-based and sampled estimates stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.operators import attribution, layer_checks
from platewise.operators.calibration import calibration_curve
from platewise.operators.features import approx_feature_medians
from platewise.operators.metrics import filter_valid_scores
from platewise.queries import features, silver, stored_models, trials
from platewise.schema import FEATURES, PITCH_KEY
from tests import by_hand
from tests.builders import build_model, table, values


def assert_medians_close(estimates_df, examples_df):
    arrow_table = examples_df.toArrow()
    rows_by_feature = {row.feature: row for row in estimates_df.collect()}
    assert rows_by_feature.keys() == set(FEATURES)
    for feature, row in rows_by_feature.items():
        feature_values = arrow_table[feature].to_numpy()
        feature_values = feature_values[~np.isnan(feature_values)]
        assert (row.n_values, row.approx_median is None) == (
            len(feature_values),
            len(feature_values) == 0,
        )
        if len(feature_values):
            max_tail_count = max(
                np.sum(feature_values < row.approx_median),
                np.sum(feature_values > row.approx_median),
            )
            assert max_tail_count <= 0.501 * len(feature_values) + 1


def test_approx_medians_on_edge_cases(spark, awkward):
    estimates_df = features.approx_feature_medians(spark, awkward.folder)
    assert_medians_close(estimates_df, features.training_set(spark, awkward.folder))


def test_approx_medians_beyond_sketch_capacity(spark):
    distributions = [
        "double(id)",
        "double(-id)",
        "exp(hash(id) / 1e8D)",
        "double(NULL)",
    ]
    examples_df = spark.range(100_000).selectExpr(
        *(f"{distributions[n % 4]} AS {name}" for n, name in enumerate(FEATURES))
    )
    assert_medians_close(approx_feature_medians(examples_df), examples_df)


def assert_deciles_close(curve_df, scores_df):
    bins = sorted(curve_df.collect())
    for trial_id, trial in scores_df.toPandas().groupby("trial_id"):
        probability = trial.strike_probability
        size = len(trial)
        bin_edge = -1.0
        trial_bins = [row for row in bins if row.trial_id == trial_id]
        assert sum(row.examples for row in trial_bins) == size
        for row in trial_bins:
            bin_scores = trial[
                (probability > bin_edge) & (probability <= row.upper_edge)
            ]
            bin_edge = row.upper_edge
            expected = (
                len(bin_scores),
                bin_scores.strike_probability.mean(),
                bin_scores.is_strike.mean(),
            )
            assert (
                row.examples,
                row.mean_predicted,
                row.observed_rate,
            ) == pytest.approx(expected)
            rank = (row.bin + 1) * size / 10
            tolerance = 0.001 * size + 1
            assert (
                (probability < bin_edge).sum() - tolerance
                <= rank
                <= (probability <= bin_edge).sum() + tolerance
            )


def test_approx_calibration_on_edge_cases(spark, awkward):
    curve_df = trials.approx_calibration_curve(spark, awkward.folder)
    assert_deciles_close(curve_df, filter_valid_scores(awkward.table("trial_scores")))


def test_approx_calibration_beyond_sketch_capacity(spark):
    columns = (
        "id % 2 AS trial_id",
        "int(id % 3 = 0) AS is_strike",
        "pow(id / 3e5D, 4) AS strike_probability",
    )
    scores_df = spark.range(300_000).selectExpr(*columns)
    assert_deciles_close(
        calibration_curve(scores_df, ["trial_id"], approximate=True), scores_df
    )


def assert_distinct_counts_close(estimates_df, pitches_df):
    period = "explode(array('all', coalesce(date_format(game_date, 'yyyy-MM'), 'unknown'))) AS period"
    counts = (
        F.count_distinct(column)
        for column in (F.struct(*PITCH_KEY), "pitcher_id", "batter_id")
    )
    exact_df = (
        pitches_df.selectExpr("*", period).groupBy("period").agg(F.count("*"), *counts)
    )
    for actual, expected in zip(values(estimates_df), values(exact_df), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_approx_distinct_counts_on_edge_cases(spark, awkward):
    assert_distinct_counts_close(
        silver.approx_distinct_pitches(spark, awkward.folder), awkward.silver_editions()
    )
    assert values(layer_checks.approx_distinct_pitches(table(spark, []))) == [
        ("all", 0, 0, 0, 0)
    ]


def test_high_cardinality_estimates_ignore_duplicates_and_partitioning(spark):
    pitches_df = spark.range(200_000).selectExpr(
        "DATE '2025-03-01' + int(id % 50) AS game_date",
        *(f"string(id % 90001) AS {column}" for column in PITCH_KEY[1:]),
    )
    estimates_df = layer_checks.approx_distinct_pitches(pitches_df)
    assert_distinct_counts_close(estimates_df, pitches_df)
    union_estimates_df = layer_checks.approx_distinct_pitches(
        pitches_df.union(pitches_df).repartition(3)
    )
    assert values(union_estimates_df.drop("row_count")) == values(
        estimates_df.drop("row_count")
    )


def test_sampled_importance_uses_all_rows_of_small_table(spark, awkward):
    _, model = awkward.registry.require("challenger")
    taken_pitches = features.training_set(spark, awkward.folder).toArrow().to_pylist()
    shap_rows = [
        by_hand.shapley_values(model, pitch, FEATURES[:5]) for pitch in taken_pitches
    ]
    expected = {
        name: np.mean([abs(shap_values.get(name, 0)) for shap_values in shap_rows])
        for name in FEATURES
    }
    ranking = (
        stored_models.sampled_importance(spark, awkward.folder)
        .orderBy("importance_rank")
        .collect()
    )
    assert {row.feature: row.approx_mean_abs_shap for row in ranking} == pytest.approx(
        expected
    )
    assert [row.feature for row in ranking] == sorted(
        FEATURES, key=lambda name: (-expected[name], name)
    )
    assert {(row.taken_pitches, row.sampled_pitches) for row in ranking} == {
        (len(taken_pitches), len(taken_pitches))
    }


def test_sample_size_grows_until_target_precision_is_met(spark):
    model = build_model(
        ("rel_speed", 95, True, (0, 9), (4, 1)),
        ("spin_rate", 50, False, (-1, 5), (1, 5)),
    )
    pitches_df = spark.range(400_000).selectExpr(
        *(f"double(pmod(hash(id, '{name}'), 120)) {name}" for name in FEATURES)
    )
    exact_df = attribution.importance_ranking(
        attribution.tree_attributions(pitches_df, model)
    )
    estimates_df = attribution.sampled_importance(pitches_df, model, first_sample=200)
    assert 2_000 < estimates_df.first().pitches < 100_000
    repartitioned_estimates_df = attribution.sampled_importance(
        pitches_df.repartition(3), model, first_sample=200
    )
    assert repartitioned_estimates_df.first().pitches == estimates_df.first().pitches
    assert dict(values(estimates_df, "feature", "mean_abs_shap")) == pytest.approx(
        dict(values(exact_df, "feature", "mean_abs_shap")), rel=0.05
    )
