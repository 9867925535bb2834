"""Tests that quarantine release and file withdrawal are idempotent and recover from a failure at each step."""

from datetime import date

import pytest

from platewise.plans import repairs
from platewise.plans.repairs import (
    ReleaseReport,
    WithdrawalReport,
    release_quarantine,
    withdraw_deliveries,
)
from platewise.schema import DATE_CORRECTIONS, FILE_PATHS
from platewise.sources.tables import AppendTable, MergeTable
from platewise.streaming.bronze import import_records
from platewise.streaming.gold import score_to_gold
from platewise.streaming.silver import transform_to_silver
from tests.builders import (
    BRONZE_EXPORT,
    register_constant_model,
    record,
    stopped_in,
    table,
    values,
)


def load(lake, load_id, *records):
    import_records(lake, table(lake.spark, records, BRONZE_EXPORT), load_id)
    transform_to_silver(lake)


def replies(spark, *date_texts):
    rows = [
        {
            "file_path": "/landing/a.csv",
            "date_text": text,
            "game_date": date(2025, 3, 1),
        }
        for text in date_texts
    ]
    return table(spark, rows, DATE_CORRECTIONS)


def make_bad_file_df(spark):
    return table(spark, [{"file_path": "/landing/bad.csv"}], FILE_PATHS)


def read_silver_and_gold(lake):
    return values(lake.silver.read()), values(lake.gold.read())


@pytest.mark.parametrize(
    "stop", [None, (MergeTable, "_replace"), (AppendTable, "_replace")]
)
def test_released_records_leave_quarantine_and_propagate_to_gold(spark, lake, stop):
    register_constant_model(lake, 1.0)
    valid_records = [record(1, loaded=2, Outs="0"), record(2, loaded=2, Outs="0")]
    invalid_records = [
        record(number, loaded, Date="TBD", Outs="1")
        for number, loaded in ((1, 1), (2, 3), (3, 1))
    ]
    load(lake, "first", *valid_records, *invalid_records, record(4, Date="tbd"))
    score_to_gold(lake)

    if stop:
        with stopped_in(*stop):
            release_quarantine(lake, replies(spark, "TBD"))
    report = release_quarantine(lake, replies(spark, "TBD"))
    assert stop or report == ReleaseReport(released=3, remaining=1)
    assert values(lake.silver.read(), "pitch_of_pa", "outs") == [(1, 0), (2, 1), (3, 1)]
    assert values(spark.table(lake.quarantine.name), "date_text") == [("tbd",)]

    register_constant_model(lake, 2.0)
    score_to_gold(lake)
    assert values(lake.gold.read(), "pitch_of_pa", "model_version") == [
        (1, "1"),
        (2, "2"),
        (3, "2"),
    ]
    before = read_silver_and_gold(lake)
    assert release_quarantine(lake, replies(spark, "TBD")) == ReleaseReport(
        released=0, remaining=1
    )
    assert read_silver_and_gold(lake) == before


@pytest.mark.parametrize(
    "stop", [None, (MergeTable, "apply"), (repairs, "follow_silver")]
)
def test_withdrawal_restores_overwritten_rows(spark, lake, stop):
    register_constant_model(lake, 1.0)
    load(
        lake,
        "good",
        record(1, Outs="0"),
        record(2, Outs="0"),
        record(3, Outs="0", Date="TBD"),
    )
    load(
        lake,
        "bad",
        *(record(number, loaded=2, file="bad.csv", Outs="9") for number in (2, 3, 4))
    )
    release_quarantine(lake, replies(spark, "TBD"))
    score_to_gold(lake)

    register_constant_model(lake, 2.0)
    if stop:
        with stopped_in(*stop):
            withdraw_deliveries(lake, make_bad_file_df(spark))
    report = withdraw_deliveries(lake, make_bad_file_df(spark))
    assert stop or report == WithdrawalReport(restored=2, deleted=1)
    assert values(lake.silver.read(), "pitch_of_pa", "outs") == [(1, 0), (2, 0), (3, 0)]
    assert values(lake.gold.read(), "pitch_of_pa", "model_version") == [
        (1, "1"),
        (2, "2"),
        (3, "2"),
    ]
    assert values(lake.daily_accuracy.read(), "pitches") == [(3,)]

    before = read_silver_and_gold(lake)
    score_to_gold(lake)
    assert withdraw_deliveries(lake, make_bad_file_df(spark)) == WithdrawalReport(
        restored=0, deleted=0
    )
    assert read_silver_and_gold(lake) == before


def test_replay_does_not_reinsert_withdrawn_records(spark, lake):
    register_constant_model(lake, 1.0)
    score_to_gold(lake)
    load(lake, "first", record(1), record(2, file="bad.csv"))
    withdraw_deliveries(lake, make_bad_file_df(spark))
    lake.reset_progress(lake.silver_table)
    assert transform_to_silver(lake).silver_rows == score_to_gold(lake).gold_rows == 1
    assert lake.bronze.read().count() == 2


def test_withdrawal_fully_parses_only_records_of_affected_pitches(
    spark, lake, monkeypatch
):
    parsed_counts = []
    accepted_records = repairs.accepted_records
    monkeypatch.setattr(
        repairs,
        "accepted_records",
        lambda df: parsed_counts.append(df.count()) or accepted_records(df),
    )
    register_constant_model(lake, 1.0)
    load(
        lake,
        "all",
        *(record(number, Outs="0") for number in range(9)),
        record(2, loaded=2, file="bad.csv", Outs="9")
    )
    assert withdraw_deliveries(lake, make_bad_file_df(spark)) == WithdrawalReport(
        restored=1, deleted=0
    )
    assert values(lake.silver.read(), "pitch_of_pa", "outs") == [
        (number, 0) for number in range(9)
    ]
    assert parsed_counts == [2]
