"""Tests that every query with reference SQL returns the same rows as DuckDB on the same snapshot."""

import importlib
import importlib.util
from functools import partialmethod

import pytest

from platewise.errors import ModelNotFoundError
from platewise.plans.tuning import Search
from platewise.queries import end_to_end, stored_models
from platewise.queries.catalog import all_queries
from platewise.sources.registry import ModelRegistry
from tests.awkward_snapshot import generate_edge_case_tables, write_snapshot
from tests.comparison import assert_same_rows, run_duckdb_query

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
NON_TRAINING_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if QUERIES[name] is not end_to_end.model_lifecycle_runs
]


def assert_matches_sql(spark, name, snapshot_dir):
    query_kwargs = (
        {}
        if name in NON_TRAINING_QUERIES
        else {"search": Search(trials=2, n_estimators=(1, 3))}
    )
    result = QUERIES[name](spark, snapshot_dir, **query_kwargs).toArrow()
    assert_same_rows(result, run_duckdb_query(get_reference_sql(name), snapshot_dir))
    return result


@pytest.fixture(scope="module")
def only_models(spark, tmp_path_factory):
    model_table_names = (
        "model_versions",
        "tree_nodes",
        "alias_changes",
        "tuning_trials",
    )
    tables = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name in model_table_names
    }
    return write_snapshot(spark, tmp_path_factory.mktemp("only_models"), tables)


@pytest.fixture(scope="module")
def no_aliases(spark, tmp_path_factory):
    return write_snapshot(
        spark,
        tmp_path_factory.mktemp("no_aliases"),
        {**generate_edge_case_tables(), "alias_changes": []},
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_season_data(spark, small_snapshot, name):
    assert_matches_sql(spark, name, small_snapshot)


@pytest.mark.parametrize("name", NON_TRAINING_QUERIES)
def test_matches_sql_on_edge_cases(spark, awkward, name):
    assert assert_matches_sql(spark, name, awkward.folder).num_rows > 0


@pytest.mark.parametrize("name", NON_TRAINING_QUERIES)
def test_matches_sql_without_pitches(spark, only_models, name):
    assert_matches_sql(spark, name, only_models)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES_WITH_SQL
        if QUERIES[name].__module__ == stored_models.__name__
    ],
)
def test_reports_match_sql_without_a_prod_model(spark, no_aliases, name):
    assert_matches_sql(spark, name, no_aliases)


@pytest.mark.parametrize("name", ["score_by_alias", "gold_across_promotions"])
def test_matches_sql_when_models_are_loaded_in_batches(
    spark, awkward, name, monkeypatch
):
    monkeypatch.setattr(
        ModelRegistry,
        "load_in_turns",
        partialmethod(ModelRegistry.load_in_turns, max_nodes=1),
    )
    assert_matches_sql(spark, name, awkward.folder)


@pytest.mark.parametrize(
    "name",
    [
        "score_to_gold",
        "score_existing_silver",
        "promote_challenger",
        "rescore_history",
        "gold_merge_updates",
        "stream_gold_accuracy",
        "withdraw_deliveries",
    ],
)
def test_scoring_jobs_fail_without_a_prod_model(spark, no_aliases, name):
    with pytest.raises(ModelNotFoundError, match="prod"):
        QUERIES[name](spark, no_aliases)
