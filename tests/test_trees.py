"""Tests for tree scoring and SHAP attributions against a row-by-row reference implementation."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.models import ensemble
from platewise.models.ensemble import TreeEnsemble, feature_matrix
from platewise.models.shapley import shapley_values
from platewise.operators import attribution
from platewise.operators.attribution import tree_attributions
from platewise.operators.scoring import predict_proba, predict_with_selected_model
from platewise.queries.stored_models import importance_ranking
from platewise.schema import FEATURES
from platewise.streaming.runner import run_available
from tests import by_hand
from tests.builders import StreamSource, build_model, pitch, random_tree, table, values

MODEL_FEATURES = FEATURES[:4]
FEATURE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    0.0,
    math.nextafter(0, 1),
    0.5,
    1.0,
    2.0,
    3.0,
]

_rng = random.Random(1)
PITCHES = [
    pitch(pitch_no, **{name: _rng.choice(FEATURE_VALUES) for name in MODEL_FEATURES})
    for pitch_no in range(30)
]
MODELS = {
    "one leaf": build_model((0.5, 10), base_margin=-2.0),
    "small trees": build_model(
        *(random_tree(_rng, MODEL_FEATURES, 4) for _ in range(6)),
        (0.1, 3),
        base_margin=0.3,
    ),
    "deep trees": build_model(
        *(random_tree(_rng, MODEL_FEATURES, 8, pruning=0.05) for _ in range(2))
    ),
}
FEATURE_MATRIX = np.array(
    [[row.get(name) for row in PITCHES] for name in FEATURES], np.float64
)


@pytest.fixture
def comparisons(monkeypatch):
    """Record the feature, threshold and missing-value direction of each `TreeEnsemble.goes_left` call."""
    calls = []
    original_goes_left = TreeEnsemble.goes_left

    def spy_goes_left(model, node, features):
        calls.append(
            (model.feature[node], model.threshold[node], model.missing_left[node])
        )
        return original_goes_left(model, node, features)

    monkeypatch.setattr(TreeEnsemble, "goes_left", spy_goes_left)
    return calls


@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
def test_predict_proba_matches_reference_tree_traversal(spark, model):
    scores = values(
        predict_proba(table(spark, PITCHES), model), "pitch_of_pa", "strike_probability"
    )
    margins = [by_hand.expected_margin(model, row, MODEL_FEATURES) for row in PITCHES]
    assert [probability for _, probability in scores] == pytest.approx(
        [1 / (1 + math.exp(-m)) for m in margins]
    )


@pytest.mark.parametrize("tasks", [1, 15])
@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
def test_attributions_match_reference_shapley_values(spark, model, tasks):
    actual_rows = tree_attributions(
        table(spark, PITCHES).repartition(tasks), model, ["pitch_of_pa"]
    ).collect()
    reference_shap = [
        by_hand.shapley_values(model, row, MODEL_FEATURES) for row in PITCHES
    ]
    expected = {
        (i, name): row_shap.get(name, 0)
        for i, row_shap in enumerate(reference_shap)
        for name in FEATURES
    }
    assert {
        (row.pitch_of_pa, row.feature): row.shap_value for row in actual_rows
    } == pytest.approx(expected, abs=1e-12)
    assert [*{row.base_value for row in actual_rows}] == pytest.approx(
        [by_hand.expected_margin(model, {}, [])]
    )


def test_scoring_selects_model_per_row(spark):
    models = {1: build_model((1.0, 1)), 2: build_model((2.0, 1))}
    scored_df = predict_with_selected_model(
        table(spark, map(pitch, [None, 1, 2, 3])).coalesce(1), models, "pitch_of_pa"
    )
    assert values(scored_df, "pitch_of_pa", "margin") == [
        (None, None),
        (1, 1.0),
        (2, 2.0),
        (3, None),
    ]


def test_scoring_supports_streaming_input(spark, lake, tmp_path):
    scored_df = predict_proba(
        StreamSource(spark, tmp_path).send(pitch(1)), MODELS["one leaf"]
    )
    assert run_available(
        scored_df,
        lambda batch_df, _: values(batch_df, "margin"),
        lake.progress("scores"),
    ) == [[(-1.5,)]]


def test_importance_ranking_writes_single_csv_file(spark, awkward, tmp_path):
    ranking_df = importance_ranking(
        spark, awkward.folder, str(tmp_path / "importance.csv")
    )
    lines = [
        f"{row.feature},{row.mean_abs_shap:.6f}"
        for row in ranking_df.orderBy("importance_rank").collect()
    ]
    assert (tmp_path / "importance.csv").read_text().splitlines() == [
        "feature,mean_abs_shap",
        *lines,
    ]
    assert len(lines) == len(FEATURES)


@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
def test_large_batch_shapley_values_from_lookup_tables_match_reference(spark, model):
    features = feature_matrix(table(spark, PITCHES).select(*FEATURES).toArrow().columns)
    reference_shap = [
        by_hand.shapley_values(model, row, MODEL_FEATURES) for row in PITCHES
    ]
    expected = np.tile(
        [[row_shap.get(name, 0) for row_shap in reference_shap] for name in FEATURES],
        100,
    )
    assert (
        np.abs(shapley_values(model, np.tile(features, 100)) - expected).max() < 1e-12
    )


def test_attribution_concatenates_batches_within_partition(spark, monkeypatch):
    monkeypatch.setattr(
        attribution, "shapley_values", lambda _, features: features + features.shape[1]
    )
    pitches_df = spark.range(0, 75_000, 1, 1).withColumns(
        dict.fromkeys(FEATURES, F.col("id").cast("double"))
    )
    batch_sizes_df = tree_attributions(pitches_df, MODELS["one leaf"]).select(
        F.col("shap_value") - F.col("feature_value")
    )
    assert values(batch_sizes_df.distinct()) == [(15_000,), (60_000,)]


def test_five_level_tree_uses_level_wise_traversal(spark, monkeypatch):
    model = build_model(random_tree(random.Random(2), MODEL_FEATURES, 5, pruning=0))
    expected = [by_hand.expected_margin(model, row, MODEL_FEATURES) for row in PITCHES]
    monkeypatch.delattr(type(model), "_leaves_by_split")
    features = feature_matrix(table(spark, PITCHES).select(*FEATURES).toArrow().columns)
    assert model.margins(features).tolist() == expected


@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
def test_scoring_evaluates_shared_split_conditions_once(
    model, comparisons, monkeypatch
):
    monkeypatch.delattr(TreeEnsemble, "_leaves_by_level")
    margins = model.margins(FEATURE_MATRIX)
    assert len(comparisons) == len(set(comparisons))
    assert margins == pytest.approx(
        [by_hand.expected_margin(model, row, MODEL_FEATURES) for row in PITCHES],
        abs=1e-12,
    )
    assert model.margins(FEATURE_MATRIX[:, :0]).tolist() == []


@pytest.mark.parametrize("limit", ["_MAX_SHARED_TESTS", "_MAX_SET_LEVELS"])
@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
def test_margins_are_unchanged_when_model_exceeds_bitset_limits(
    model, limit, monkeypatch
):
    expected = model.margins(FEATURE_MATRIX)
    monkeypatch.setattr(ensemble, limit, 3)
    assert np.array_equal(
        TreeEnsemble(model.nodes(), model.base_margin).margins(FEATURE_MATRIX), expected
    )


def test_attribution_evaluates_shared_split_conditions_once(comparisons, monkeypatch):
    model = MODELS["deep trees"]
    large_batch = np.tile(FEATURE_MATRIX, 301)
    shap_values = shapley_values(model, large_batch)
    assert len(comparisons) == len(set(comparisons))
    assert (
        np.abs(shap_values - np.tile(shapley_values(model, FEATURE_MATRIX), 301)).max()
        < 1e-12
    )
    monkeypatch.setattr(ensemble, "_MAX_SHARED_TESTS", 3)
    assert np.array_equal(shapley_values(model, large_batch), shap_values)


def test_large_model_builds_lookup_tables_once_per_coalesced_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(
        attribution, "shapley_values", lambda _, features: features + features.shape[1]
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    pitches_df = spark.range(0, 240_000, 1, 12).withColumns(
        dict.fromkeys(FEATURES, F.col("id").cast("double"))
    )
    model = build_model(*[(0.5, 10)] * 10_001)
    attributions_df = tree_attributions(
        attribution.coalesce_for_attribution(pitches_df, 240_000), model
    )
    batch_size_counts_df = attributions_df.groupBy(
        F.col("shap_value") - F.col("feature_value")
    ).count()
    assert values(batch_size_counts_df) == [(120_000, 240_000 * len(FEATURES))]
