"""Tests for histogram-based boosting, using synthetic pitches whose label is a noisy function of their features."""

import gc
import math
import random
from dataclasses import astuple, replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.models import binning, boosting, histograms
from platewise.models.boosting import (
    MAX_MLLIB_ROWS,
    BoostParams,
    train_classifier,
    training_matrix,
)
from platewise.models.ensemble import feature_matrix
from platewise.operators.features import training_set
from platewise.operators.splits import count_labels, stratified_split, with_random_draws
from platewise.plans.training import retraining_backtest
from platewise.plans.tuning import Search, evaluate_model, tune_classifier
from platewise.schema import FEATURES, PITCH_KEY
from platewise.session import materialize
from tests.builders import pitch, table

SMALL_MODEL_PARAMS = BoostParams(
    n_estimators=5, max_depth=3, learning_rate=0.3, min_child_weight=15, gamma=2.0
)


@pytest.fixture(scope="module")
def few_pitches(spark):
    rng, rows = random.Random(1), []
    for number in range(900):
        height = rng.choice([None, -math.inf, 1.0, 2.0, 3.0, 4.0, math.inf])
        spin = rng.choice([None, math.nan, 1800.0, 2000.0, 2200.0])
        strike_probability = (
            0.1
            + 0.4 * (height in (2.0, 3.0, math.inf))
            + 0.3 * (spin not in (1800.0, 2000.0))
        )
        call = "StrikeCalled" if rng.random() < strike_probability else "BallCalled"
        rows.append(
            pitch(number, plate_loc_height=height, spin_rate=spin, pitch_call=call)
        )
    return materialize(with_random_draws(training_set(table(spark, rows))))


@pytest.fixture(scope="module")
def many_pitches(spark):
    feature_cols = {
        feature: F.hash("id", F.lit(feature)) / 2.0**31 for feature in FEATURES
    }
    df = spark.range(3 * MAX_MLLIB_ROWS).withColumns(
        {**feature_cols, "draw": F.xxhash64("id")}
    )
    return df.withColumn("is_strike", (F.col("plate_loc_height") < -0.3).cast("int"))


@pytest.fixture(scope="module")
def season(many_pitches):
    """Return silver data with 25,000 pitches in each of two quarters and 10,000 in a third."""
    is_strike = (F.col("is_strike") == 1) != (F.col("id") % 10 == 0)
    columns = {
        **dict.fromkeys(PITCH_KEY, F.col("id")),
        "game_date": F.make_date(
            F.lit(2025), (1 + 3 * F.floor(F.col("id") / 25_000)).cast("int"), F.lit(1)
        ),
        "pitch_call": F.when(is_strike, "StrikeCalled").otherwise("BallCalled"),
    }
    return many_pitches.withColumns(columns)


@pytest.fixture
def passes(monkeypatch):
    """Record how many fits share each pass over the blocks."""
    counts, original = [], histograms._one_pass
    monkeypatch.setattr(
        histograms,
        "_one_pass",
        lambda rows, fits: counts.append(len(fits)) or original(rows, fits),
    )
    return counts


def fit(df, params, max_mllib_rows=MAX_MLLIB_ROWS):
    with training_matrix(df, count_labels(df), max_mllib_rows) as matrix:
        return train_classifier(matrix, params)


def margins(model, df):
    return model.margins(feature_matrix(df.select(*FEATURES).toArrow().columns))


def test_histogram_trees_match_mllib(few_pitches, monkeypatch):
    monkeypatch.setattr(histograms, "_TREES_PER_REFRESH", 2)
    monkeypatch.setattr(histograms, "_TREES_PER_CHECKPOINT", 2)
    actual = fit(few_pitches, SMALL_MODEL_PARAMS, max_mllib_rows=0)
    expected = fit(few_pitches, SMALL_MODEL_PARAMS)
    assert sorted(actual.cover) == sorted(expected.cover)
    assert margins(actual, few_pitches) == pytest.approx(
        margins(expected, few_pitches), abs=1e-5
    )


def test_large_dataset_is_fitted_in_blocks_using_all_rows(many_pitches, monkeypatch):
    monkeypatch.delattr(boosting, "fit_booster")
    model = fit(many_pitches, replace(SMALL_MODEL_PARAMS, n_estimators=2))
    assert set(model.cover[model.roots]) == {3 * MAX_MLLIB_ROWS}
    assert FEATURES[model.feature[0]] == "plate_loc_height"
    assert model.threshold[0] == pytest.approx(-0.3, abs=2 / binning.MAX_BINS)


def test_subsampled_fit_is_independent_of_partitioning_and_parallelism(
    spark, many_pitches, monkeypatch
):
    params = BoostParams(
        n_estimators=2, max_depth=3, subsample=0.7, colsample_bytree=0.6
    )
    baseline = fit(many_pitches, params)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    assert baseline.nodes() == fit(many_pitches.repartition(5, "pfx_x"), params).nodes()
    assert baseline.cover[baseline.roots] == pytest.approx(
        0.7 * 3 * MAX_MLLIB_ROWS, rel=0.02
    )
    assert len(set(baseline.cover[baseline.roots])) == 2


def test_histogram_pass_excludes_worker_modules_from_garbage_collection(spark):
    root = np.array([histograms._make_leaf(0, 0, 0)], histograms._NODE)
    run_pass = partial(
        histograms._compute_partition_totals, [root], np.array([0]), 1.0, [0], []
    )

    def count_gc_tracked_objects(_):
        gc.unfreeze()
        before = len(gc.get_objects())
        list(run_pass())
        return before, len(gc.get_objects())

    ((before, after),) = (
        spark.sparkContext.parallelize([0], 1).map(count_gc_tracked_objects).collect()
    )
    assert after < before / 10


def test_deep_tree_leaf_cover_matches_leaf_assignments_at_scoring(many_pitches):
    with_nulls_df = many_pitches.withColumn(
        "spin_rate", F.when(F.col("id") % 3 > 0, F.col("spin_rate"))
    )
    df = with_nulls_df.withColumn("is_strike", F.pmod("draw", F.lit(2)).cast("int"))
    model = fit(df, BoostParams(n_estimators=2, max_depth=9))
    features = feature_matrix(df.select(*FEATURES).toArrow().columns)
    leaf_indices = np.concatenate(
        [model._leaves_by_split(root, features) for root in model.roots]
    )
    assert np.array_equal(np.bincount(leaf_indices), model.cover * model.is_leaf)


def test_medium_dataset_is_not_over_partitioned(many_pitches):
    with training_matrix(many_pitches, count_labels(many_pitches)) as matrix:
        assert matrix.rows.blocks.getNumPartitions() <= 2
        assert (
            matrix.rows.blocks.map(lambda block: len(block[2])).sum()
            == 3 * MAX_MLLIB_ROWS
        )


def test_backtest_quarters_share_passes_and_match_standalone_fits(season, passes):
    params = BoostParams(n_estimators=4, max_depth=2)
    quarters = retraining_backtest(season, params).collect()
    assert [row.train_rows for row in quarters] == [25_000, 50_000]
    assert passes == [2] * 8
    df = materialize(with_random_draws(training_set(season)))
    for start, *row in quarters:
        model = fit(df.filter(F.col("game_date") < start), params)
        assert row[3:] == pytest.approx(
            astuple(evaluate_model(model, df.filter(F.col("game_date") == start))),
            abs=1e-12,
        )


def test_small_row_selections_are_batched_across_blocks_for_aggregation(monkeypatch):
    bins = np.tile(np.arange(50_000) % 50, (len(FEATURES), 1)).astype(np.uint8)
    misclassified = (bins, np.ones(50_000, bool), np.full(50_000, -50.0))
    leaf = histograms._make_leaf(0, 0, 0)
    tree = np.array([(1, 0, 9, False, 0.0, 1), leaf, leaf], histograms._NODE)
    batch_sizes, bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda cells, *args: batch_sizes.append(len(cells)) or bincount(cells, *args),
    )
    monkeypatch.setattr(histograms, "_settle_worker", lambda: None)
    counts, sums = histograms._compute_partition_totals(
        [tree], np.array([1]), 1.0, [0], [(n, *misclassified) for n in range(8)]
    )
    assert batch_sizes == [60_000] * len(FEATURES) + [20_000] * len(FEATURES)
    assert counts[counts > 0].tolist() == [8_000] * 10 * len(FEATURES)
    assert np.array_equal(sums * histograms._ERROR_UNIT, counts)


def test_search_trials_share_passes_and_match_standalone_fits(lake, season, passes):
    search = Search(trials=3, parallelism=2, n_estimators=(3, 5), max_depth=(1, 3))
    trials = []
    run = lake.training_run()
    split = stratified_split(training_set(season))
    with training_matrix(split.part("train"), split.sizes["train"]) as matrix:
        tune_classifier(run, split, matrix, search, inspect=trials.append)
        assert max(passes) == search.parallelism
        assert sum(passes) == sum(
            params.n_estimators * params.max_depth for params in search.candidates()
        )
        for trial in trials:
            assert (
                trial.model.nodes()
                == train_classifier(matrix, search.candidates()[trial.trial_no]).nodes()
            )
    assert len(trials) == run.read("trials").count() == search.trials


def test_rows_are_sampled_once_per_tree_across_levels_and_trials(monkeypatch):
    n_rows = 1_001
    fractions = [0.6, 0.9, 1.0]
    seeds = [(42, 0), (42, 1)]
    block = (
        7,
        np.zeros((len(FEATURES), n_rows), np.uint8),
        np.ones(n_rows, bool),
        np.zeros(n_rows),
    )
    used_seeds = []
    default_rng = np.random.default_rng
    monkeypatch.setattr(
        np.random,
        "default_rng",
        lambda seed: used_seeds.append(seed) or default_rng(seed),
    )
    monkeypatch.setattr(histograms, "_settle_worker", lambda: None)
    (by_fit,) = histograms._refresh_blocks(
        dict.fromkeys(range(3), ()), fractions, seeds, [dict.fromkeys(range(3), block)]
    )
    root = np.array([histograms._make_leaf(0, 0, 0)], histograms._NODE)
    for seed in seeds:
        for fit_no, fraction in enumerate(fractions):
            counts, _ = histograms._compute_partition_totals(
                [root], np.array([0]), fraction, seed, [by_fit[fit_no]]
            )
            assert counts[0].sum() == np.count_nonzero(
                default_rng([*seed, 8]).random(n_rows) < fraction
            )
    assert len(used_seeds) == len(seeds)


def test_deep_tree_traversal_does_not_filter_rows_at_each_level(monkeypatch):
    rng = np.random.default_rng(2)
    depth = 10
    leaf = histograms._make_leaf(0, 0, 0)
    bins = rng.integers(-1, binning.MAX_BINS + 1, (len(FEATURES), 5_000), np.int8)
    nodes = [leaf] * (2 * depth + 1)
    expected = np.full(5_000, 2 * depth)
    for level in reversed(range(depth)):
        missing_left = level % 2 == 0
        nodes[2 * level] = (2 * level + 1, level, level, missing_left, 0.0, 1)
        expected[np.where(bins[level] < 0, missing_left, bins[level] <= level)] = (
            2 * level + 1
        )
    with monkeypatch.context() as patch:
        patch.delattr(np, "flatnonzero")
        leaf_indices = histograms._find_leaves(
            np.array(nodes, histograms._NODE), bins.view(np.uint8)
        )
    assert np.array_equal(leaf_indices, expected)
