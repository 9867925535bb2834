"""Tests for metrics and recalibration against worked examples and brute-force reference implementations."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from platewise.operators.calibration import calibration_curve
from platewise.operators.isotonic import isotonic_recalibration
from platewise.operators.metrics import approx_roc_auc, evaluate, compute_loss_metrics
from platewise.operators.platt import sigmoid_recalibration
from platewise.queries import trials
from platewise.session import session_settings
from platewise.sources.snapshot import Snapshot
from tests import by_hand
from tests.awkward_snapshot import write_snapshot
from tests.builders import values

_rng = random.Random(1)


def called(probabilities, strike_rate_fn=lambda probability: probability**2):
    return [
        int(_rng.random() < strike_rate_fn(probability))
        for probability in probabilities
    ], probabilities


WORKED_EXAMPLE = [0, 0, 1, 0, 1, 1, 1, 1], [
    0.125,
    0.25,
    0.25,
    0.5,
    0.5,
    0.75,
    0.75,
    0.875,
]
CALIBRATED = called([_rng.random() for _ in range(500)])
TIED = called(
    [_rng.choice([0.0, 5e-324, 0.3, 0.5, 1.0]) for _ in range(300)],
    lambda p: 0.1 + 0.8 * p,
)
NEAR_TIED = called(
    [0.4 + _rng.random() * 1e-9 for _ in range(300)], lambda p: (p - 0.4) * 1e9
)
INVERTED = called([_rng.random() for _ in range(200)], lambda p: 1 - p)
CONSTANT = [0, 1, 1], [0.5] * 3
SEPARABLE = [0] * 50 + [1] * 50, [0.49] * 50 + [0.51] * 50
ONLY_BALLS = [0] * 4, [0.0, 0.2, 0.9, 1.0]
TRIALS = [
    WORKED_EXAMPLE,
    CALIBRATED,
    TIED,
    NEAR_TIED,
    INVERTED,
    CONSTANT,
    SEPARABLE,
    ONLY_BALLS,
]
INVALID_SCORES = [(1, None), (0, math.nan), (1, 1.5), (0, -0.1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        {
            "trial_id": trial_id,
            "example_id": example_id,
            "is_strike": label,
            "strike_probability": probability,
        }
        for trial_id, trial in enumerate(TRIALS)
        for example_id, (label, probability) in enumerate(
            [*zip(*trial, strict=True), *INVALID_SCORES]
        )
    ]
    return write_snapshot(
        spark, tmp_path_factory.mktemp("trials"), {"trial_scores": rows}
    )


@pytest.fixture(scope="module")
def scores(spark, folder):
    return (
        Snapshot(spark, folder)
        .table("trial_scores")
        .filter("strike_probability BETWEEN 0 AND 1")
    )


def test_metrics_match_worked_example(scores):
    example_df = scores.filter("trial_id = 0")
    expected = pytest.approx((0.487837, 0.16015625, 0.75), abs=1e-6)
    for metrics_df in (evaluate(example_df, []), compute_loss_metrics(example_df, [])):
        assert values(metrics_df, "log_loss", "brier", "accuracy") == [expected]
    assert evaluate(example_df, []).first().auc == 13 / 15
    curve = values(
        calibration_curve(example_df, ["trial_id"], 4),
        "bin",
        "examples",
        "mean_predicted",
        "observed_rate",
    )
    np.testing.assert_allclose(
        curve,
        [(0, 3, 0.625 / 3, 1 / 3), (1, 2, 0.5, 0.5), (2, 2, 0.75, 1), (3, 1, 0.875, 1)],
    )


def test_auc_matches_pairwise_reference(scores):
    actual = [
        auc for _, auc in values(evaluate(scores, ["trial_id"]), "trial_id", "auc")
    ]
    assert actual == pytest.approx(
        [by_hand.pairwise_auc(*trial) for trial in TRIALS], abs=1e-12
    )


def assert_bounds_hold(estimates_df, max_width):
    assert estimates_df.columns == [
        "trial_id",
        "positives",
        "negatives",
        "approx_auc",
        "auc_low",
        "auc_high",
    ]
    for (labels, probabilities), row in zip(
        TRIALS, sorted(estimates_df.collect()), strict=True
    ):
        assert (row.positives, row.negatives) == (labels.count(1), labels.count(0))
        exact_auc = by_hand.pairwise_auc(labels, probabilities)
        if exact_auc is None:
            assert (row.approx_auc, row.auc_low, row.auc_high) == (None, None, None)
        else:
            assert (
                0
                <= row.auc_low
                <= row.approx_auc
                <= row.auc_high
                <= min(1, row.auc_low + max_width)
            )
            assert row.auc_low - 1e-12 <= exact_auc <= row.auc_high + 1e-12


def test_approx_auc_has_tight_bounds_even_for_near_tied_scores(spark, folder):
    assert_bounds_hold(trials.approx_roc_auc(spark, folder), 0.005)


def test_histogram_only_bounds_contain_exact_auc(scores):
    assert_bounds_hold(approx_roc_auc(scores, ["trial_id"], max_width=1.0), 1)


def assert_loss_minimized(fits_df):
    for (labels, probabilities), row in zip(
        TRIALS, sorted(fits_df.collect()), strict=True
    ):
        clipped, labels = np.clip(probabilities, 1e-6, 1 - 1e-6), np.array(labels)
        logits = np.log(clipped / (1 - clipped))
        margins = row.slope * logits + row.intercept
        errors = 1 / (1 + np.exp(-margins)) - labels
        assert (
            errors @ logits + row.slope - 1,
            errors.sum() + row.intercept,
        ) == pytest.approx((0, 0), abs=1e-5)
        mean_losses = [
            np.logaddexp(0, (1 - 2 * labels) * margin).mean()
            for margin in (logits, margins)
        ]
        assert [row.examples, row.log_loss_before, row.log_loss_after] == pytest.approx(
            [len(logits), *mean_losses]
        )
        assert row.log_loss_after <= row.log_loss_before


def test_sigmoid_fit_converges_to_zero_gradient(spark, folder):
    assert_loss_minimized(trials.sigmoid_recalibration(spark, folder))


def test_sigmoid_fit_converges_from_poor_initialization(scores):
    assert_loss_minimized(sigmoid_recalibration(scores, "trial_id", start_bins=0))


def assert_isotonic(fits_df):
    rows = sorted(fits_df.collect())
    for trial_id, (labels, probabilities) in enumerate(TRIALS):
        blocks = [row for row in rows if row.trial_id == trial_id]
        expected = by_hand.isotonic_fit(labels, probabilities)
        assert [block.block_no for block in blocks] == list(range(1, len(blocks) + 1))
        assert [block.calibrated_probability for block in blocks] == sorted(
            map(float, set(expected.values()))
        )
        for block in blocks:
            block_scores = [
                p
                for p in probabilities
                if expected[p] == Fraction(block.called_strikes, block.examples)
            ]
            assert (block.min_probability, block.max_probability) == (
                min(block_scores),
                max(block_scores),
            )
            assert block.examples == len(block_scores)


def test_isotonic_fit_matches_least_squares_reference(spark, folder):
    assert_isotonic(trials.isotonic_recalibration(spark, folder))


def test_isotonic_fit_is_independent_of_partitioning_and_batch_size(spark, scores):
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    with session_settings(spark, small_batch_conf):
        assert_isotonic(isotonic_recalibration(scores, "trial_id"))
