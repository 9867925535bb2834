"""Tests for the CSV expressions against a character-by-character reference parser. Malformed inputs are synthetic."""

import json
from itertools import product

from pyspark.sql import functions as F

from platewise.functions.csv_text import (
    cell_count,
    nullify_duplicate_headers,
    header_line,
    record_count,
    split_cells,
)
from platewise.functions.payload import payload_json, variant_pack
from platewise.session import create_literal_df

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_cells(line: str) -> list[str]:
    cells = [""]
    in_quotes = False
    next_starts_cell = True
    position = 0
    while position < len(line):
        character = line[position]
        at_cell_start = next_starts_cell
        next_starts_cell = False
        if in_quotes and line.startswith('""', position):
            cells[-1] += '"'
            position += 1
        elif character == '"' and (in_quotes or at_cell_start):
            in_quotes = not in_quotes
        elif character == "," and not in_quotes:
            cells.append("")
            next_starts_cell = True
        else:
            cells[-1] += character
        position += 1
    return cells


def read_lines(content: str) -> list[str]:
    lines = (line.removesuffix("\r") for line in content.removeprefix(BOM).split("\n"))
    return [line for line in lines if line.strip(" ")]


def generate_all_strings(fragments: list[str], max_fragments: int) -> list[str]:
    return [
        "".join(sequence)
        for length in range(max_fragments + 1)
        for sequence in product(fragments, repeat=length)
    ]


def apply_to_texts(spark, texts, column_fn):
    df = create_literal_df(spark, [(text,) for text in texts], {"text": "string"})
    return df.select(column_fn(F.col("text"))).toArrow().column(0).to_pylist()


def test_cell_splitting_matches_reference_for_all_short_lines(spark):
    lines = generate_all_strings(['"', ",", "a", " "], 6)
    assert apply_to_texts(spark, lines, split_cells) == [
        read_cells(line) for line in lines
    ]
    assert apply_to_texts(spark, lines, cell_count) == [
        len(read_cells(line)) for line in lines
    ]


def test_header_and_record_count_match_reference_for_all_short_files(spark):
    contents = generate_all_strings([BOM, "\n", "\r\n", " ", "a,"], 5)
    lines_per_file = [read_lines(content) for content in contents]
    assert apply_to_texts(spark, contents, header_line) == [
        lines[0] if lines else None for lines in lines_per_file
    ]
    assert apply_to_texts(spark, contents, record_count) == [
        len(lines[1:]) for lines in lines_per_file
    ]


def test_preserves_multi_megabyte_quoted_cell(spark):
    note = 'low, "away" ' * 200_000
    assert apply_to_texts(
        spark, ['1,"' + note.replace('"', '""') + '",2'], split_cells
    ) == [["1", note, "2"]]


def test_payload_pads_or_truncates_rows_and_keeps_first_duplicate_column(spark):
    lines_df = create_literal_df(
        spark, [("8:15,007,x,surplus",), ("1",), (", ",)], {"text": "string"}
    )
    payload = variant_pack(
        nullify_duplicate_headers(F.lit(["b", "a", "b"])), split_cells(F.col("text"))
    )
    payload_df = lines_df.select(payload.alias("data"))
    json_payloads = [
        text for (text,) in payload_df.select(payload_json(payload_df)).collect()
    ]
    assert json_payloads[0] == '{"a":"007","b":"8:15"}'
    assert [json.loads(text) for text in json_payloads[1:]] == [
        {"a": None, "b": "1"},
        {"a": " ", "b": None},
    ]
