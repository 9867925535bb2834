"""Tests that the change feed and monitors match the batch result across micro-batches and restarts."""

from functools import partial

from platewise.plans.replay import interrupt_and_resume
from platewise.queries import bronze_sql, gold_sql, silver_sql
from platewise.schema import SILVER, SILVER_CHANGES
from platewise.sources import files
from platewise.streaming.bronze import import_records
from platewise.streaming.change_feed import sequence_changes, publish_editions
from platewise.streaming.gold import score_to_gold
from platewise.streaming.monitors import track_arrival_lag
from platewise.streaming.runner import run_available
from tests.awkward_snapshot import TABLES, generate_edge_case_tables
from tests.builders import (
    BRONZE_EXPORT,
    StreamSource,
    pitch,
    record,
    stopped_in,
    table,
    values,
)
from tests.comparison import assert_same_rows, run_duckdb_query


def stream_in_batches(spark, folder, table_name):
    source = StreamSource(spark, folder, TABLES[table_name])
    for start in range(3):
        source.send(*generate_edge_case_tables()[table_name][start::3])
    return source.stream


def test_change_feed_matches_batch_result_after_restart(spark, awkward, tmp_path):
    updates = stream_in_batches(spark, tmp_path, "silver_updates")
    feed = interrupt_and_resume(
        partial(
            publish_editions,
            awkward.lakehouse(),
            awkward.table("silver_pitches"),
            updates,
        )
    )
    expected = run_duckdb_query(silver_sql.SILVER_CHANGE_FEED, awkward.folder)
    assert_same_rows(
        sequence_changes(feed.read()).select(expected.column_names).toArrow(), expected
    )


def test_chunked_sequencing_of_skewed_keys_matches_default(spark):
    change_types = ["insert"] + ["update"] * 39
    rows = [
        pitch(number, version / 300_000, change_type=change_type)
        for number in (None, 1)
        for version, change_type in enumerate(change_types)
    ]
    changes_df = table(spark, rows, SILVER_CHANGES)
    assert values(sequence_changes(changes_df, max_at_once=1)) == values(
        sequence_changes(changes_df)
    )


def test_downstream_consumer_receives_each_version_once(spark, lake, tmp_path):
    updates = StreamSource(spark, tmp_path)
    for _ in range(2):
        updates.send(pitch(1, loaded=1), pitch(1, loaded=2), pitch(2, loaded=1))
    feed = publish_editions(lake, table(spark, [pitch(1, loaded=1)]), updates.stream)
    (actual,) = run_available(
        feed.stream(100),
        lambda batch_df, _: values(batch_df, *SILVER),
        lake.progress("reader"),
    )
    assert actual == values(table(spark, [pitch(1, loaded=2), pitch(2, loaded=1)]))


def test_downstream_consumer_receives_one_insert_per_new_pitch(spark, lake, tmp_path):
    updates = StreamSource(spark, tmp_path)
    for rows in (
        [pitch(1, loaded=2, outs=0), pitch(1, loaded=3, outs=2)],
        [pitch(1, loaded=2, outs=1), pitch(1)],
    ):
        feed = publish_editions(lake, table(spark, []), updates.send(*rows))
    (actual,) = run_available(
        feed.stream(100),
        lambda batch_df, _: values(batch_df, "outs", "change_type"),
        lake.progress("r"),
    )
    assert actual == [(None, "update"), (0, "insert"), (1, "replace"), (2, "update")]


def test_interrupted_load_is_counted_once_after_retries(spark, lake):
    load = partial(
        import_records,
        lake,
        table(spark, map(record, range(4)), BRONZE_EXPORT),
        "first",
    )
    with stopped_in(files, "move"):
        load()
    assert track_arrival_lag(lake).isEmpty()
    for _ in range(2):
        load()
        assert (
            values(track_arrival_lag(lake), "sum(records)")
            == [(lake.bronze.read().count(),)]
            == [(4,)]
        )


def test_arrival_lag_matches_batch_result_after_restart(spark, awkward, tmp_path):
    report_df = interrupt_and_resume(
        partial(
            track_arrival_lag,
            awkward.lakehouse(),
            stream_in_batches(spark, tmp_path, "bronze_records"),
        )
    )
    assert_same_rows(
        report_df.toArrow(),
        run_duckdb_query(bronze_sql.STREAM_ARRIVAL_LAG, awkward.folder),
    )


def test_daily_accuracy_matches_batch_result_after_restart(spark, awkward, tmp_path):
    lake = awkward.lakehouse()
    interrupt_and_resume(
        partial(
            score_to_gold, lake, stream_in_batches(spark, tmp_path, "silver_updates")
        )
    )
    report_df = lake.daily_accuracy.read()
    assert_same_rows(
        report_df.toArrow(),
        run_duckdb_query(gold_sql.STREAM_GOLD_ACCURACY, awkward.folder),
    )
