"""Tests for parsing cell text into typed values."""

import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from platewise.errors import DataQualityError
from platewise.functions.cells import parse
from platewise.functions.columns import null_safe_hash, lookup
from platewise.operators.bronze_checks import pitch_key_collisions, strict_cast_failures
from platewise.operators.projection import bronze_preview, typed_projection
from platewise.schema import LINEAGE, PITCH
from platewise.session import session_settings, create_literal_df
from tests.builders import BRONZE_EXPORT, record, table, values

VALID_CELLS = {
    "int": {"3": 3, " 3 ": 3, "+007": 7, "-2147483648": -(2**31)},
    "double": {
        "1.5": 1.5,
        " .5 ": 0.5,
        "2.": 2.0,
        "-1E-2": -0.01,
        "+inf": math.inf,
        "-INFINITY": -math.inf,
    },
    "date": {
        "3/7/2023": date(2023, 3, 7),
        "03/07/2023": date(2023, 3, 7),
        "2/29/2024": date(2024, 2, 29),
    },
    "string": {"8:15": "8:15", " 007 ": " 007 ", "": ""},
}
INVALID_CELLS = {
    "int": ["", " ", "1.0", "1e3", "2147483648", "\t3", "3\n", "NA"],
    "double": ["", ".", "NA", "#N/A", "4,75", "1d", "1f", "0x1p3", "-NaN", "1e", "1\n"],
    "date": [
        "",
        "2023-03-07",
        "3/7/23",
        "2/30/2025",
        "13/1/2025",
        " 3/7/2023",
        "3/7/2023 10:00",
        "1/1/0000",
    ],
    "string": [],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("sql_type", VALID_CELLS)
def test_parse_accepts_only_valid_formats(spark, sql_type, ansi):
    expected = {
        **VALID_CELLS[sql_type],
        **dict.fromkeys([*INVALID_CELLS[sql_type], None]),
    }
    cells_df = create_literal_df(
        spark, [(text,) for text in expected], {"text": "string"}
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(values(cells_df, "text", parse(F.col("text"), sql_type))) == expected
        )


@pytest.mark.parametrize("payload", ["data", "parse_json(data)"])
def test_typed_projection_matches_keys_exactly_and_keeps_every_record(spark, payload):
    rows = [
        record(1, **{"Top/Bottom": "Top", "RelSpeed": "nan", "Tilt": "8:15"}),
        record(2, **{"Top.Bottom": "Top", "relspeed": "80", "Date": "TBD"}),
        record(3, Date=None),
    ]
    typed_df = typed_projection(
        table(spark, rows, BRONZE_EXPORT).selectExpr(f"{payload} AS data", *LINEAGE)
    )
    assert dict(typed_df.dtypes) == {**PITCH, **LINEAGE, "date_rejected": "boolean"}
    assert values(
        typed_df,
        "pitch_of_pa",
        "inning_half",
        "string(rel_speed)",
        "tilt",
        "date_rejected",
    ) == [
        (1, "Top", "NaN", "8:15", False),
        (2, None, None, None, True),
        (3, None, None, None, False),
    ]


def test_strict_cast_error_reports_file_header_and_value(spark):
    valid_df = table(spark, [record(1, RelSpeed="NaN", Outs=None)], BRONZE_EXPORT)
    invalid_df = table(
        spark, [record(1, file="bad.csv", RelSpeed="4,75")], BRONZE_EXPORT
    )
    assert len(typed_projection(valid_df, strict=True).collect()) == 1
    assert strict_cast_failures(valid_df, strict=True).isEmpty()
    with pytest.raises(PySparkException, match=r"bad\.csv, RelSpeed: .4,75."):
        typed_projection(invalid_df, strict=True).collect()
    with pytest.raises(DataQualityError, match=r"bad\.csv, RelSpeed: .4,75."):
        strict_cast_failures(invalid_df, strict=True)


def test_strict_collision_check_allows_corrections_in_later_loads(spark):
    assert pitch_key_collisions(
        table(spark, [record(1), record(1, loaded=2)], BRONZE_EXPORT), strict=True
    ).isEmpty()
    with pytest.raises(DataQualityError, match="2 records"):
        pitch_key_collisions(
            table(spark, [record(1), record(1)], BRONZE_EXPORT), strict=True
        )


def test_bronze_preview_shows_latest_records_and_flags_cast_failures(spark):
    rows = [
        record(1, 1, PitchNo="1"),
        record(2, 2, PitchNo="2.0"),
        record(3, 3, PitchNo="3", RelSpeed="88.5"),
    ]
    bronze_df = table(spark, rows, BRONZE_EXPORT).selectExpr(
        "parse_json(data) AS data", *LINEAGE
    )
    actual = values(
        bronze_preview(bronze_df, rows=2), "pitch_no", "release_speed", "cast_failed"
    )
    assert actual == [(None, None, True), (3, 88.5, False)]


def test_lookup_matches_arbitrary_string_keys_exactly(spark):
    mapping = {"it's": 1, "back\\slash": 2, "${spark.app.name}": 3, "": 4}
    expected = {**mapping, "IT'S": None, None: None}
    df = create_literal_df(spark, [(text,) for text in expected], {"text": "string"})
    assert dict(values(df, "text", lookup("text", mapping))) == expected
    assert dict(values(df, "text", lookup("text", {}))) == dict.fromkeys(expected)


def test_null_safe_hash_distinguishes_null_positions(spark):
    df = create_literal_df(spark, [(1, None), (None, 1)], {"a": "int", "b": "int"})
    assert df.select(null_safe_hash(["a", "b"])).distinct().count() == 2
