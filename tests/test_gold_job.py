"""Tests for gold scoring across incremental runs, model promotions and full rescoring."""

from functools import partial

import pytest

from platewise.errors import ModelNotFoundError
from platewise.operators.gold_reports import daily_accuracy
from platewise.plans.replay import interrupt_and_resume
from platewise.queries import gold_sql
from platewise.queries.gold import SCORES
from platewise.schema import GOLD, PITCH_KEY
from platewise.sources import files
from platewise.streaming import gold
from platewise.streaming.gold import (
    rescore_all,
    score_backlog,
    score_to_gold,
    upsert_predictions,
)
from platewise.streaming.silver import backfill_silver
from tests.awkward_snapshot import generate_edge_case_tables
from tests.builders import (
    BRONZE_EXPORT,
    StreamSource,
    day,
    corrupt_parquet_files,
    pitch,
    register_constant_model,
    record,
    rows_read_from,
    stopped_in,
    table,
    values,
)
from tests.comparison import assert_same_rows, run_duckdb_query


@pytest.fixture
def feed(spark, tmp_path):
    return StreamSource(spark, tmp_path)


def versions(lake):
    return dict(values(lake.gold.read(), "pitch_of_pa", "model_version"))


def assert_report_is_current(lake):
    assert_same_rows(
        lake.daily_accuracy.read().toArrow(), daily_accuracy(lake.gold.read()).toArrow()
    )


def test_scoring_is_independent_of_batching_order_and_replays(awkward, feed):
    tables = generate_edge_case_tables()
    lake = awkward.lakehouse()
    for offset in range(3):
        feed.send(*(tables["silver_updates"] + tables["silver_pitches"])[offset::3])
    interrupt_and_resume(partial(score_to_gold, lake, feed.stream))
    expected = run_duckdb_query(gold_sql.SCORE_TO_GOLD, awkward.folder)
    assert_same_rows(lake.gold.read().drop("scored_at").toArrow(), expected)


def test_multi_batch_backlog_uses_point_in_time_models(awkward, feed):
    for offset in range(2):
        feed.send(*generate_edge_case_tables()["silver_updates"][offset::2])
    scored_df = interrupt_and_resume(
        partial(score_backlog, awkward.lakehouse(), feed.stream)
    )
    expected = run_duckdb_query(gold_sql.GOLD_ACROSS_PROMOTIONS, awkward.folder)
    assert_same_rows(
        scored_df.select(*PITCH_KEY, "silver_processed_time", *SCORES).toArrow(),
        expected,
    )


@pytest.mark.parametrize("next_job", [score_backlog, score_to_gold])
def test_scoring_is_deferred_until_a_model_is_available(lake, feed, next_job):
    register_constant_model(lake, 1.0, at=day(2))
    lake.registry.remove_alias("prod", at=day(5))
    score_backlog(lake, feed.send(pitch(1, loaded=1), pitch(2, loaded=3)))
    score_backlog(lake, feed.send(pitch(2, loaded=5), pitch(3, loaded=6)))
    assert values(
        score_backlog(lake, feed.send(pitch(2, loaded=4))),
        "pitch_of_pa",
        "model_version",
    ) == [(1, "1")]
    assert versions(lake) == {1: "1"}
    assert_report_is_current(lake)

    register_constant_model(lake, 2.0, at=day(9))
    next_job(lake, feed.stream)
    assert versions(lake) == {1: "1", 2: "2", 3: "2"}
    assert lake.unscored.read().isEmpty()


def test_imported_and_rebuilt_silver_is_scored_without_a_change_log(spark, lake):
    register_constant_model(lake, 1.0)
    lake.silver.overwrite(
        table(spark, [pitch(1), pitch(1), pitch(2, loaded=5), pitch(3, game_date=None)])
    )
    assert score_to_gold(lake).gold_rows == 3

    register_constant_model(lake, 2.0)
    lake.silver.overwrite(table(spark, [pitch(1), pitch(2, loaded=4), pitch(4)]))
    score_to_gold(lake)
    assert versions(lake) == {1: "1", 2: "2", 4: "2"}
    assert_report_is_current(lake)

    files_before = lake.gold.read().inputFiles()
    score_to_gold(lake)
    assert lake.gold.read().inputFiles() == files_before


def test_gold_is_scanned_once_for_report_and_row_count_and_never_when_idle(spark, lake):
    register_constant_model(lake, 1.0)
    lake.silver.overwrite(
        table(spark, [pitch(1), pitch(1), pitch(None), pitch(None, game_date=None)])
    )
    for expected in (3, 0):
        with rows_read_from(lake.gold) as rows_read:
            assert score_to_gold(lake).gold_rows == 3
        assert rows_read.value == expected


def test_row_count_is_correct_when_gold_is_empty_or_has_no_report(spark, lake, feed):
    register_constant_model(lake, 1.0)
    assert score_to_gold(lake, feed.send()).gold_rows == 0
    lake.gold.overwrite(
        table(spark, [pitch(1), pitch(1), pitch(None, game_date=None)], GOLD)
    )
    assert score_to_gold(lake, feed.stream).gold_rows == 3
    assert score_to_gold(lake, feed.send(pitch(2))).gold_rows == 4


def test_row_count_is_correct_after_interruption_before_report_refresh(lake, feed):
    register_constant_model(lake, 1.0)
    score_to_gold(lake, feed.send(pitch(1)))
    with stopped_in(gold, "refresh_daily_accuracy"):
        score_to_gold(lake, feed.send(pitch(2, game_date=None)))
    assert score_to_gold(lake, feed.stream).gold_rows == 2


def test_merged_row_is_scored_even_if_imported_row_has_later_timestamp(spark, lake):
    null_inning_fields = dict.fromkeys(("inning", "inning_half", "pa_of_inning"))
    register_constant_model(lake, 1.0)
    lake.silver.overwrite(
        table(
            spark,
            [pitch(number, loaded=99_000, **null_inning_fields) for number in (1, 2)],
        )
    )
    score_to_gold(lake)
    register_constant_model(lake, 2.0)
    backfill_silver(lake, table(spark, [record(1)], BRONZE_EXPORT), "spring")
    score_to_gold(lake)
    assert versions(lake) == {1: "2", 2: "1"}


def test_rescoring_refreshes_report_and_marks_earlier_changes_processed(spark, lake):
    register_constant_model(lake, -1.0)
    score_to_gold(lake)
    backfill_silver(
        lake,
        table(spark, [record(1, PitchCall="StrikeCalled")], BRONZE_EXPORT),
        "first",
    )
    score_to_gold(lake)
    assert values(lake.daily_accuracy.read(), "accuracy") == [(0.0,)]

    register_constant_model(lake, 1.0)
    rescore_all(lake)
    assert values(lake.daily_accuracy.read(), "accuracy") == [(1.0,)]

    corrupt_parquet_files(lake.silver_changes.path)
    backfill_silver(
        lake, table(spark, [record(2, Date="3/2/2025")], BRONZE_EXPORT), "second"
    )
    assert score_to_gold(lake).gold_rows == 2
    assert_report_is_current(lake)


def test_missing_prod_model_raises_and_writes_nothing(lake, feed):
    register_constant_model(lake, 1.0, "challenger")
    with pytest.raises(ModelNotFoundError):
        score_to_gold(lake, feed.send(pitch(1)))
    assert files.list_names(lake.spark, lake.root) == ["registry"]


def test_new_model_scores_only_rows_changed_after_promotion(lake, feed):
    register_constant_model(lake, -1.0)
    register_constant_model(lake, 0.0, "challenger")
    report = score_to_gold(lake, feed.send(pitch(1), pitch(2), pitch(3)))
    assert (report.gold_table, report.model_version, report.gold_rows) == (
        lake.gold.name,
        1,
        3,
    )
    scored_at = dict(values(lake.gold.read(), "pitch_of_pa", "scored_at"))

    lake.registry.promote_challenger()
    score_to_gold(lake, feed.send(pitch(2), pitch(3, loaded=2), pitch(4)))
    assert versions(lake) == {1: "1", 2: "1", 3: "2", 4: "2"}
    after = values(lake.gold.read(), "pitch_of_pa", "scored_at", "predicted_is_strike")
    assert [(ts == scored_at.get(number), pred) for number, ts, pred in after] == [
        (True, 0)
    ] * 2 + [(False, 1)] * 2


@pytest.mark.parametrize(("max_filtered_keys", "scans"), [(3, 1), (2, 2)])
def test_resent_pitches_scan_gold_once_when_key_filter_applies(
    lake, feed, monkeypatch, max_filtered_keys, scans
):
    monkeypatch.setattr(gold, "MAX_FILTERED_KEYS", max_filtered_keys)
    monkeypatch.setattr(gold, "refresh_daily_accuracy", lambda *_: None)
    monkeypatch.setattr(gold.VersionScorer, "report", lambda *_: None)
    register_constant_model(lake, 1.0)
    score_to_gold(lake, feed.send(pitch(None), pitch(1), pitch(2)))
    register_constant_model(lake, 2.0)
    with rows_read_from(lake.gold) as rows_read:
        score_to_gold(lake, feed.send(pitch(None), pitch(None), pitch(3)))
    assert versions(lake) == {None: "1", 1: "1", 2: "1", 3: "2"}
    assert rows_read.value == 3 * scans


def test_batches_without_changes_write_nothing(lake, feed):
    register_constant_model(lake, 1.0)
    score_to_gold(lake, feed.send(pitch(1)))
    files_before = lake.gold.read().inputFiles()
    feed.send()
    score_to_gold(lake, feed.send(pitch(1)))
    assert lake.gold.read().inputFiles() == files_before


def test_rescoring_overwrites_gold_and_incremental_runs_resume(spark, lake, feed):
    register_constant_model(lake, 1.0)
    score_to_gold(lake, feed.send(pitch(1)))
    for _ in range(2):
        assert (
            upsert_predictions(lake, table(spark, [pitch(9, game_date=None)])).gold_rows
            == 2
        )
    progress_before = lake.progress(lake.gold_table)

    register_constant_model(lake, 2.0)
    assert rescore_all(lake, table(spark, [pitch(1), pitch(1)])).gold_rows == 1
    assert lake.progress(lake.gold_table) != progress_before

    register_constant_model(lake, 3.0)
    score_to_gold(lake, feed.send(pitch(2)))
    assert versions(lake) == {1: "2", 2: "3"}
