"""Tests that dataset splits are exactly sized, deterministic, and independent of date and player."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platewise.operators.splits import (
    class_weights,
    compute_split_sizes,
    stratified_split,
    with_random_draws,
)
from platewise.queries import features
from platewise.schema import PITCH_KEY
from tests.builders import values
from tests.comparison import assert_same_rows

TEST_FRACTION_EXPR = "avg(int(split = 'test'))"


@pytest.fixture(scope="module")
def examples(spark):
    """Return labeled examples in which a third of the rows are duplicates of a single row."""
    return spark.range(3001).selectExpr(
        "IF(id < 1000, NULL, id) AS pitch", "int(id < 1100) AS is_strike"
    )


@settings(database=None)
@given(balls=st.integers(0, 10**13), strikes=st.integers(0, 10**13))
def test_split_sizes_preserve_class_proportions(balls, strikes):
    total = balls + strikes
    counts = {0: balls, 1: strikes}
    sizes = compute_split_sizes(counts)
    test_size = sum(sizes["test"].values())
    assert test_size == (total + 3) // 4
    for label, count in counts.items():
        assert sizes["test"][label] + sizes["train"][label] == count
        assert 2 * abs(sizes["test"][label] * total - test_size * count) <= total


def test_split_size_ties_break_in_favor_of_ball_class():
    assert compute_split_sizes({0: 2, 1: 2}) == {
        "test": {0: 1, 1: 0},
        "train": {0: 1, 1: 2},
    }


def test_weights_balance_the_classes():
    assert class_weights({0: 3, 1: 5}) == {0: 1.0, 1: 0.6}
    assert class_weights({0: 3, 1: 0}) is None


def test_split_is_exact_and_depends_on_seed_but_not_partitioning(examples):
    split = stratified_split(examples)
    assignments = values(split.rows, "pitch", "is_strike", "split")
    assert [row[:2] for row in assignments] == values(examples)
    assert Counter(row[1:] for row in assignments if row[2] == "test") == {
        (0, "test"): 476,
        (1, "test"): 275,
    }
    shuffled_split = stratified_split(examples.orderBy(F.rand(1)).repartition(7))
    assert values(shuffled_split.rows, "pitch", "is_strike", "split") == assignments
    assert (
        values(stratified_split(examples, seed=7).rows, "pitch", "is_strike", "split")
        != assignments
    )
    assert (
        0.2
        < split.rows.filter("pitch IS NULL").selectExpr(TEST_FRACTION_EXPR).first()[0]
        < 0.3
    )


@pytest.mark.parametrize("size", [0, 1, 5, 400])
def test_validation_set_is_drawn_from_training_set(spark, size):
    examples_df = spark.range(size).selectExpr("id", "int(id % 5 = 0) AS is_strike")
    split = stratified_split(examples_df, ("test", "validation"))
    expected_counts = {
        (name, label): n
        for name, counts in split.sizes.items()
        for label, n in counts.items()
        if n
    }
    assert Counter(values(split.rows, "split", "is_strike")) == expected_counts
    assert values(split.part("test")) == values(
        stratified_split(examples_df).part("test")
    )


def test_random_draws_are_unchanged_when_duplicates_are_numbered_across_tasks(examples):
    draws = values(with_random_draws(examples, copies_per_run=64))
    assert draws == values(with_random_draws(examples))
    assert len(set(draws)) == 3001


def test_season_split_covers_all_taken_pitches_and_is_uniform_across_months(
    spark, medium_snapshot
):
    split_df = features.stratified_split(spark, medium_snapshot)
    taken_df = features.training_set(spark, medium_snapshot).select(
        *PITCH_KEY, "is_strike"
    )
    assert_same_rows(split_df.drop("split").toArrow(), taken_df.toArrow())
    sizes = values(
        split_df.groupBy("is_strike").pivot("split", ["train", "test"]).count()
    )
    assert sizes == values(
        features.class_weights(spark, medium_snapshot).drop("weight")
    )
    monthly_stats = (
        split_df.groupBy(F.month("game_date"))
        .agg(F.count("*"), F.expr(TEST_FRACTION_EXPR))
        .collect()
    )
    assert all(
        abs(test_fraction - 0.25) <= 2 / math.sqrt(count)
        for _, count, test_fraction in monthly_stats
    )


def test_stable_holdout_assigns_each_pitch_to_one_split(spark, medium_snapshot):
    split_df = features.stable_holdout_split(spark, medium_snapshot)
    taken_df = features.training_set(spark, medium_snapshot)
    assert (
        split_df.filter("source_table = 'silver_pitches'").count()
        == taken_df.count()
        < split_df.count()
    )
    keys_df = split_df.select(*PITCH_KEY, "split").distinct()
    assert keys_df.count() == keys_df.drop("split").distinct().count()
    for group_expr in ("true", "month(game_date)", "pitcher_id"):
        group_stats = (
            keys_df.groupBy(F.expr(group_expr))
            .agg(F.count("*"), F.expr(TEST_FRACTION_EXPR))
            .collect()
        )
        assert all(
            abs(test_fraction - 0.25) <= 3 / math.sqrt(count)
            for _, count, test_fraction in group_stats
        )
