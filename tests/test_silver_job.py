"""Tests for type casting and merging into silver across multiple micro-batches and runs."""

from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platewise.errors import DataQualityError
from platewise.operators.merging import newest
from platewise.operators.projection import accepted_records
from platewise.plans.replay import interrupt_and_resume
from platewise.schema import SILVER
from platewise.sources.lakehouse import Lakehouse
from platewise.sources.tables import MergeTable
from platewise.streaming.bronze import import_records
from platewise.streaming.silver import backfill_silver, transform_to_silver
from tests.awkward_snapshot import generate_edge_case_tables
from tests.builders import (
    BRONZE_EXPORT,
    StreamSource,
    corrupt_parquet_files,
    pitch,
    record,
    stop_at_batch,
    stopped_in,
    table,
    values,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def feed(spark, tmp_path):
    return StreamSource(spark, tmp_path, BRONZE_EXPORT)


def test_result_is_independent_of_batch_boundaries_and_order(spark, lake, feed):
    records = generate_edge_case_tables()["bronze_records"]
    for start in (2, 0, 1):
        feed.send(*records[start::3])
    report = transform_to_silver(lake, feed.stream)
    expected_df = newest(accepted_records(table(spark, records, BRONZE_EXPORT)))
    assert_same_rows(
        lake.silver.read().drop("silver_processed_time").toArrow(),
        expected_df.toArrow(),
    )
    assert_same_rows(
        lake.silver.read().toArrow(), newest(lake.silver_changes.read()).toArrow()
    )
    assert report.records_read == len(records)
    assert (report.preview.columns, report.preview.count()) == (list(SILVER), 20)


def test_report_counts_are_independent_of_batching_and_interruption(spark):
    loads = [
        [record(1), record(2, Date="TBD")],
        [record(1, loaded=2), record(9, loaded=2)],
        [record(9), record(3)],
    ]
    reports = []
    for max_files, run in (
        (1, partial(stop_at_batch, batch_no=2)),
        (100, lambda job: job()),
    ):
        lake = Lakehouse.scratch(spark, max_files_per_batch=max_files)
        backfill_silver(lake, table(spark, [record(9)], BRONZE_EXPORT), "earlier")
        for index, rows in enumerate(loads):
            import_records(
                lake, table(spark, rows, BRONZE_EXPORT).coalesce(1), f"load{index}"
            )
        reports.append(run(partial(transform_to_silver, lake)))
    counts = {
        (r.records_read, r.rejected, r.keys_inserted, r.keys_updated, r.superseded)
        for r in reports
    }
    assert counts == {(6, 1, 2, 1, 2)}


def test_each_payload_is_read_only_once_across_runs(spark, lake, feed, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def count_reads(payloads: pa.Array) -> pa.Array:
        read_count.add(len(payloads))
        return payloads

    for rows in ([record(1), record(2, Date="TBD")], [record(1, loaded=2)]):
        corrupt_parquet_files(tmp_path)
        transform_to_silver(
            lake, feed.send(*rows).withColumn("data", count_reads("data"))
        )
    assert read_count.value == 3


def test_duplicate_and_stale_records_do_not_change_silver_or_change_log(lake, feed):
    transform_to_silver(
        lake, feed.send(*(record(number, loaded=5, Outs="1") for number in (1, 2, 3)))
    )
    null_update = record(1, loaded=400)
    duplicate = record(2, loaded=5, Outs="1")
    stale = record(3, loaded=4, Outs="2")
    report = transform_to_silver(
        lake, feed.send(null_update, duplicate, stale, record(4), record(4))
    )
    assert (
        report.keys_inserted,
        report.keys_updated,
        report.superseded,
        report.silver_rows,
    ) == (1, 3, 1, 4)
    assert values(lake.silver.read(), "pitch_of_pa", "outs") == [
        (1, None),
        (2, 1),
        (3, 1),
        (4, None),
    ]
    changes = values(lake.silver_changes.read(), "pitch_of_pa", "change_type")
    assert changes == [
        (1, "insert"),
        (1, "update"),
        (2, "insert"),
        (3, "insert"),
        (4, "insert"),
    ]


def test_batch_replay_is_idempotent_for_silver_and_quarantine(lake, feed):
    feed.send(record(1), record(2, Date=None), record(3, Date="3/16/25"))
    report = interrupt_and_resume(partial(transform_to_silver, lake, feed.stream))
    assert (
        report.records_read,
        report.rejected,
        report.keys_inserted,
        report.silver_rows,
    ) == (3, 1, 2, 2)
    assert values(
        lake.quarantine.read(), "data:PitchofPA::int", "date_text", "file_name"
    ) == [(3, "3/16/25", "a.csv")]
    assert lake.silver_changes.read().count() == 2
    assert transform_to_silver(lake, feed.stream).records_read == 0


def test_failure_between_change_log_write_and_merge_loses_no_data(lake, feed):
    with stopped_in(MergeTable, "apply"):
        transform_to_silver(lake, feed.send(record(1), record(2)))
    assert transform_to_silver(lake, feed.stream).silver_rows == 2


def test_strict_mode_fails_before_writing(lake, feed):
    with pytest.raises(DataQualityError, match=r"bad\.csv, Date: 'TBD'"):
        transform_to_silver(
            lake,
            feed.send(record(1), record(2, file="bad.csv", Date="TBD")),
            strict=True,
        )
    assert lake.silver.read().isEmpty() and lake.quarantine.read().isEmpty()


def test_backfill_overwrites_newer_rows_and_is_idempotent(spark, lake):
    null_keys = dict.fromkeys(("inning", "inning_half", "pa_of_inning"))
    lake.silver.overwrite(
        table(
            spark,
            [pitch(number, loaded=9, outs=0, **null_keys) for number in (1, 1, 2)],
        )
    )
    records_df = table(
        spark, [record(1, Outs="2"), record(3), record(4, Date="TBD")], BRONZE_EXPORT
    )
    for _ in range(2):
        backfill_silver(lake, records_df, "spring")
        silver_rows = values(
            lake.silver.read(),
            "pitch_of_pa",
            "outs",
            "silver_processed_time = file_batch_time",
        )
        assert silver_rows == [
            (1, 2, False),
            (1, 2, False),
            (2, 0, True),
            (3, None, False),
        ]
        assert lake.quarantine.read().count() == 1


def test_replay_does_not_compare_batch_with_silver_again(
    spark, lake, feed, monkeypatch
):
    calls = []
    candidates_for = MergeTable.candidates_for
    monkeypatch.setattr(
        MergeTable,
        "candidates_for",
        lambda *args: calls.append(1) or candidates_for(*args),
    )
    report = interrupt_and_resume(
        partial(
            transform_to_silver,
            lake,
            feed.send(record(1), record(2), record(2, loaded=2)),
        )
    )
    assert (
        report.records_read,
        report.keys_inserted,
        report.superseded,
        report.silver_rows,
    ) == (3, 2, 1, 2)
    assert len(calls) == 1
