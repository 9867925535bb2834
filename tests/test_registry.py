"""Tests for model versions, aliases, and distinguishing a missing model from a missing registry."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from platewise.errors import ModelNotFoundError, SizeLimitError
from platewise.operators.features import taken_pitches
from platewise.operators.zone import zone_sizes
from platewise.plans.scheduled_run import has_prod_model
from platewise.schema import FEATURES
from platewise.sources.registry import collect_nodes
from tests.builders import (
    day,
    build_model,
    pitch,
    register_constant_model,
    random_tree,
    table,
    values,
)
from tests.comparison import assert_same_rows


def get_versions_by_alias(lake):
    return {
        alias: model_version.version
        for alias, model_version in lake.registry.aliases().items()
    }


def test_registered_model_round_trips_with_features_and_input_example(spark, lake):
    model = build_model(
        (0.5, 3),
        random_tree(random.Random(1), FEATURES, 5, pruning=0.1),
        base_margin=-0.25,
    )
    version = lake.registry.register(model, table(spark, map(pitch, range(9))))
    loaded_model = lake.registry.load(lake.registry.versions())[version]
    assert (loaded_model.nodes(), loaded_model.base_margin) == (model.nodes(), -0.25)
    example_df = lake.registry.input_example(version)
    assert (example_df.columns, example_df.count()) == (list(FEATURES), 5)
    with pytest.raises(SizeLimitError):
        collect_nodes(lake.registry.table("tree_nodes"), limit=3)


def test_versions_are_numbered_per_model_name(spark, lake):
    versions = [
        lake.registry.register(build_model((0, 1)), table(spark, []), name)
        for name in ("a", "b", "a")
    ]
    assert [(version.model_id, version.version) for version in versions] == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert values(lake.registry.status()) == [
        ("a", False, None, None, 2),
        ("b", False, None, None, 1),
    ]


def test_promotion_rollback_and_removal_each_log_one_alias_change(lake):
    assert lake.registry.promote_challenger() is None
    register_constant_model(lake, 1.0, alias=None)
    register_constant_model(lake, 2.0, "challenger")
    assert not has_prod_model(lake)
    lake.registry.promote_challenger()
    assert get_versions_by_alias(lake) == {"challenger": 2, "prod": 2}
    lake.registry.set_alias("prod", 1, at=day(-9000))
    lake.registry.remove_alias("challenger")
    with pytest.raises(ModelNotFoundError, match="no version 3"):
        lake.registry.set_alias("prod", 3)
    assert get_versions_by_alias(lake) == {"prod": 1}
    assert values(lake.registry.table("alias_changes"), "change_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_versions_exceeding_node_limit_are_compared_in_batches(awkward):
    taken_df = taken_pitches(awkward.table("silver_pitches"))
    registry = awkward.registry
    single_batch, multi_batch = (
        [
            {str(version.version): model for version, model in batch.items()}
            for batch in batches
        ]
        for batches in (
            registry.load_in_turns(registry.versions(), max_nodes)
            for max_nodes in (10_000, 1)
        )
    )
    assert (len(single_batch), len(multi_batch)) == (1, 2)
    assert_same_rows(
        *(
            zone_sizes(taken_df, batches, "pitch_call").toArrow()
            for batches in (single_batch, multi_batch)
        )
    )


def test_missing_registry_raises(lake, tmp_path):
    misconfigured_lake = replace(lake, registry_folder=str(tmp_path / "mistyped"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        has_prod_model(misconfigured_lake)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        misconfigured_lake.set_up(str(tmp_path / "landing"))


def test_corrupt_registry_raises(lake):
    register_constant_model(lake, 1.0)
    # Simulate a corrupt Parquet file.
    Path(lake.registry.folder, "alias_changes.parquet", "part-9.parquet").write_text(
        "not a Parquet file"
    )
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        has_prod_model(lake)
