"""Tests for selecting the latest record per pitch and for upserts."""

import math

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from platewise.operators.merging import prefilter_by_keys, newer_than, newest, upsert
from platewise.session import MAX_BROADCAST_ROWS, create_literal_df
from tests.builders import day, pitch, table, values

COLUMNS = {"a": "string", "b": "int", "value": "int"}
KEYS = st.tuples(st.sampled_from([None, "", "x"]), st.sampled_from([None, 0, 1]))
VALUES = st.none() | st.integers(0, 9)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    target=st.lists(st.tuples(KEYS, VALUES), max_size=15),
    source=st.dictionaries(KEYS, VALUES),
)
@example(
    target=[((None, 1), 1), ((None, 1), 2), (("", 1), 3)],
    source={(None, 1): None, (None, None): 4},
)
def test_upsert_overwrites_matched_rows_and_inserts_unmatched(spark, target, source):
    expected = [
        (*key, source[key], "updated") if key in source else (*key, value, "kept")
        for key, value in target
    ]
    expected += [
        (*key, value, "inserted")
        for key, value in source.items()
        if key not in dict(target)
    ]
    target_df, source_df = (
        create_literal_df(spark, [(*k, v) for k, v in rows], COLUMNS)
        for rows in (target, source.items())
    )
    merged_df = upsert(target_df, source_df, ["a", "b"])
    assert sorted(map(tuple, merged_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert values(
        upsert(merged_df.drop("merge_action"), source_df, ["a", "b"]), *COLUMNS
    ) == values(merged_df, *COLUMNS)


def test_recency_columns_are_compared_in_priority_order(spark):
    cases = [
        ({"silver_processed_time": day(2)}, {"file_batch_time": day(9)}),
        ({"file_batch_time": day(2)}, {"file_modification_time": day(9)}),
        ({"file_modification_time": day(2)}, {"file_path": "/landing/z.csv"}),
        ({"file_path": "/landing/b.csv"}, {"pitch_no": 99}),
        ({"pitch_no": -5}, {"pitch_no": None, "rel_speed": 99.0}),
        ({"rel_speed": math.nan}, {"rel_speed": math.inf}),
    ]
    rows = [
        pitch(number, **newer, hang_time=None)
        for number, (newer, _) in enumerate(cases)
    ]
    rows += [
        pitch(number, **older, hang_time=1.0) for number, (_, older) in enumerate(cases)
    ] * 2
    latest_df = newest(table(spark, rows).repartition(5), count_as="seen")
    assert values(latest_df, "pitch_of_pa", "hang_time", "seen") == [
        (number, None, 3) for number in range(len(cases))
    ]


def test_column_pruning_selects_the_same_latest_record(spark):
    df = table(
        spark,
        [pitch(1, pitch_no=2, catcher_id="a"), pitch(1, pitch_no=1, catcher_id="z")],
    )
    assert (
        values(newest(df, keep=["catcher_id"]), "catcher_id")
        == values(newest(df), "catcher_id")
        == [("a",)]
    )


def test_only_strictly_newer_rows_are_changes(spark):
    stored_df = table(spark, [pitch(number, loaded=2) for number in (None, 1, 2)])
    incoming_df = table(
        spark,
        [
            pitch(None, loaded=3),
            pitch(1, loaded=2),
            pitch(2, loaded=1),
            pitch(3, loaded=1),
        ],
    )
    assert values(newer_than(incoming_df, stored_df), "pitch_of_pa", "change_type") == [
        (None, "update"),
        (3, "insert"),
    ]


@pytest.mark.parametrize("in_one_pass", [False, True])
def test_column_values_break_recency_ties(spark, in_one_pass):
    speeds = {
        None: (None, 1.0),
        1: (1.0, None),
        2: (math.inf, math.nan),
        3: (math.nan, math.nan),
        4: (None, None),
    }
    stored, incoming = (
        [
            pitch(number, game_date=None, rel_speed=pair[side])
            for number, pair in speeds.items()
        ]
        * 2
        for side in (0, 1)
    )
    stored += [
        pitch(5, loaded=1, outs=2),
        pitch(5, loaded=3),
        pitch(6, loaded=1, outs=2),
    ]
    incoming += [pitch(5, loaded=2), pitch(6, loaded=2), pitch(7)]

    def detect_changes(*inputs):
        changes_df = newer_than(
            *(table(spark, rows) for rows in inputs), in_one_pass=in_one_pass
        )
        return values(changes_df, "pitch_of_pa", "change_type")

    assert detect_changes(incoming, stored) == [
        (None, "update"),
        (2, "update"),
        (6, "update"),
        (7, "insert"),
    ]
    assert detect_changes([], stored) == []
    assert detect_changes([pitch(None)] * 2, []) == [(None, "insert")]


@pytest.mark.parametrize(
    ("wanted_count", "expected"), [(2, [None, 1]), (MAX_BROADCAST_ROWS + 1, [None, 1])]
)
def test_key_prefilter_retains_all_matching_rows(spark, wanted_count, expected):
    df, keys_df = (
        table(spark, map(pitch, numbers)) for numbers in ([None, 1, 2], [None, 1])
    )
    assert values(prefilter_by_keys(df, keys_df, wanted_count), "pitch_of_pa") == [
        (number,) for number in expected
    ]
