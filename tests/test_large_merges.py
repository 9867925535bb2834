"""Tests for the large-table merge and scoring code paths, using lowered size thresholds and a few synthetic pitches."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from platewise.operators import merging
from platewise.operators.merging import DELETE, INSERT, UPDATE
from platewise.schema import SILVER_CHANGES
from platewise.sources import tables
from platewise.sources.tables import MergeTable
from platewise.streaming import gold
from tests.builders import (
    StreamSource,
    pitch,
    register_constant_model,
    rows_read_from,
    table,
    values,
)

UNIQUE_KEY_ROWS = [
    pitch(number, game_date=date(2025, 3, 1 + number % 2), pitch_call="once")
    for number in range(1, 41)
]
DUPLICATE_KEY_ROWS = [
    pitch(None, loaded, game_date=None, pitch_call=call)
    for loaded, call in enumerate(["old", "old", "new"])
]
EXPECTED_LATEST = [(None, "new"), *((number, "once") for number in range(1, 41))]


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(merging, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(merging, "MAX_BROADCAST_PITCHES", 0)
    monkeypatch.setattr(tables, "MAX_BROADCAST_PITCHES", 0)


@pytest.fixture
def shuffled(monkeypatch):
    """Record the number of pitch rows shuffled by each write."""
    counts, original = [], MergeTable._clustered

    def record_row_count(self, df, sizes):
        if "pitch_call" in df.columns:
            counts.append(df.count())
        return original(self, df, sizes)

    monkeypatch.setattr(MergeTable, "_clustered", record_row_count)
    return counts


def test_large_merge_shuffles_only_changed_rows(spark, lake, shuffled):
    lake.silver.overwrite(table(spark, UNIQUE_KEY_ROWS + DUPLICATE_KEY_ROWS))
    changes = [
        pitch(None, game_date=None, change_type=UPDATE),
        pitch(2, change_type=DELETE),
    ]
    lake.silver.apply(
        table(spark, [*changes, pitch(99, change_type=INSERT)], SILVER_CHANGES)
    )
    action_counts_df = (
        lake.silver.read_with_bookkeeping()
        .groupBy("merge_action", "pitch_call")
        .count()
    )
    assert values(action_counts_df) == [
        (None, "once", 39),
        ("inserted", None, 1),
        ("updated", None, 3),
    ]
    assert shuffled == [43, 4]


def test_large_merge_computes_changed_rows_once(spark, lake):
    lake.silver.overwrite(table(spark, UNIQUE_KEY_ROWS + DUPLICATE_KEY_ROWS))
    changes = [
        pitch(None, game_date=None, change_type=UPDATE),
        pitch(2, change_type=DELETE),
    ]
    with rows_read_from(lake.silver) as rows_read:
        lake.silver.apply(table(spark, changes, SILVER_CHANGES))
    assert values(lake.silver.read().groupBy("pitch_call").count()) == [
        (None, 3),
        ("once", 39),
    ]
    assert rows_read.value <= 2 * (len(UNIQUE_KEY_ROWS) // 2 + len(DUPLICATE_KEY_ROWS))


def test_scoring_stored_silver_does_not_shuffle_unique_key_rows(
    spark, lake, shuffled, monkeypatch
):
    monkeypatch.setattr(gold, "MAX_BROADCAST_ROWS", 0)
    register_constant_model(lake, 1.0)
    lake.silver.overwrite(table(spark, UNIQUE_KEY_ROWS + DUPLICATE_KEY_ROWS))
    gold.score_to_gold(lake)
    assert (
        values(spark.table(lake.gold.name), "pitch_of_pa", "pitch_call")
        == EXPECTED_LATEST
    )
    assert shuffled == [43, 1]


def test_scoring_stored_silver_computes_duplicate_key_rows_once(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(gold, "MAX_BROADCAST_ROWS", 0)
    register_constant_model(lake, 1.0)
    lake.silver.overwrite(table(spark, UNIQUE_KEY_ROWS + DUPLICATE_KEY_ROWS))
    with rows_read_from(lake.silver) as rows_read:
        assert gold.score_to_gold(lake).gold_rows == len(EXPECTED_LATEST)
    assert rows_read.value <= 4 * len(UNIQUE_KEY_ROWS + DUPLICATE_KEY_ROWS)


def test_rescoring_sorts_only_duplicate_key_rows(spark, lake, monkeypatch):
    ranked_counts, original = [], merging.newest
    monkeypatch.setattr(
        merging, "newest", lambda df: ranked_counts.append(df.count()) or original(df)
    )
    register_constant_model(lake, 1.0)
    gold.rescore_all(lake, table(spark, UNIQUE_KEY_ROWS + DUPLICATE_KEY_ROWS))
    assert values(lake.gold.read(), "pitch_of_pa", "pitch_call") == EXPECTED_LATEST
    assert ranked_counts == [3]


def test_stream_scoring_uses_small_input_splits(spark, lake, tmp_path, monkeypatch):
    split_sizes = []

    def record_split_size(df, row_count):
        split_sizes.append(
            df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
        )
        return merging.newest_of_stored(df, row_count)

    monkeypatch.setattr(gold, "newest_of_stored", record_split_size)
    register_constant_model(lake, 1.0)
    gold.score_to_gold(
        lake, StreamSource(spark, tmp_path).send(*UNIQUE_KEY_ROWS, *DUPLICATE_KEY_ROWS)
    )
    assert values(lake.gold.read(), "pitch_of_pa", "pitch_call") == EXPECTED_LATEST
    assert split_sizes == ["16m"]


def test_large_write_bounds_rows_per_task(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "_ROWS_PER_WRITER", 200)
    dates = [date(2025, 3, 1)] * 7 + [date(2025, 3, 2), date(2025, 3, 3), None]
    pitches_df = table(
        spark, [pitch(number, game_date=dates[number % 10]) for number in range(2000)]
    )
    lake.silver.overwrite(pitches_df)
    task_id = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    rows_per_task = [
        count for _, count in values(lake.silver.read().groupBy(task_id).count())
    ]
    assert len(rows_per_task) == 10 and max(rows_per_task) < 260
    columns = ("pitch_of_pa", "game_date")
    assert values(spark.table(lake.silver.name), *columns, "game_day") == values(
        pitches_df, *columns, "game_date"
    )


def test_rescoring_scales_write_task_count_with_row_count(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "_ROWS_PER_WRITER", 100)
    register_constant_model(lake, 1.0)
    gold.rescore_all(lake, table(spark, map(pitch, range(600))))
    rows_per_file = [
        count
        for _, count in values(
            lake.gold.read().groupBy(F.col("_metadata.file_name")).count()
        )
    ]
    assert (len(rows_per_file), sum(rows_per_file)) == (6, 600) and max(
        rows_per_file
    ) < 140


def test_rescoring_scales_deduplication_task_count_with_row_count(
    spark, lake, monkeypatch
):
    rows_per_task, original = [], merging.newest

    def record_partition_sizes(df):
        latest_df = original(df)
        rows_per_task.extend(latest_df.rdd.glom().map(len).collect())
        return latest_df

    monkeypatch.setattr(merging, "newest", record_partition_sizes)
    monkeypatch.setattr(tables, "_ROWS_PER_WRITER", 100)
    register_constant_model(lake, 1.0)
    gold.rescore_all(
        lake,
        table(
            spark,
            [pitch(number, loaded) for number in range(1000) for loaded in range(2)],
        ),
    )
    assert (
        sum(rows_per_task) == lake.gold.read().count() == 1000
        and max(rows_per_task) < 100
    )
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
