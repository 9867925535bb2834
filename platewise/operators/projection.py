"""Parse raw bronze payloads into typed pitch columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.cells import (
    fails_to_parse,
    parse,
    parse_double,
    parse_int,
    parse_strict,
)
from platewise.functions.payload import (
    payload_json,
    payload_map,
    payload_struct,
    payload_variant,
)
from platewise.schema import LINEAGE, PITCH_FIELDS, Field, fields_for


def extract_raw_fields(
    bronze: DataFrame, fields: Sequence[Field], carry: Sequence[str] = ()
) -> DataFrame:
    """Extract each field as a raw string under its silver column name, passing through the `carry` columns.

    The payload is decoded inside a generator to block predicate pushdown. Spark would otherwise push later filters
    below the projection and decode the payload again for every field reference.
    """
    raw_fields = payload_struct(bronze, [field.header for field in fields])
    return bronze.select(
        F.inline(F.array(raw_fields)).alias(*(field.column for field in fields)), *carry
    )


def explode_payload(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Explode each payload into one (`header`, `cell_text`) row per key, passing through the `carry` columns."""
    return bronze.select(
        F.explode(payload_map(bronze)).alias("header", "cell_text"), *carry
    )


def _typed_columns(fields: Sequence[Field], strict: bool) -> dict[str, Column]:
    def parse_field(field: Field) -> Column:
        if strict:
            return parse_strict(
                F.col(field.column),
                field.type,
                F.concat_ws(", ", "file_path", F.lit(field.header)),
            )
        return parse(F.col(field.column), field.type)

    columns = {
        field.column: parse_field(field) for field in fields if field.type != "string"
    }
    return {**columns, "date_rejected": fails_to_parse(F.col("game_date"), "date")}


def typed_projection(
    bronze: DataFrame,
    fields: Sequence[Field] = PITCH_FIELDS,
    strict: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Project bronze records to typed pitch columns, lineage, `carry` and `date_rejected`. Supports streaming input.

    Unparseable values become null or, with `strict`, fail the query with an error naming the file, header and value.
    `date_rejected` flags records whose date is present but unparseable; `fields` must include the date.
    """
    return extract_raw_fields(bronze, fields, [*LINEAGE, *carry]).withColumns(
        _typed_columns(fields, strict)
    )


def decode_records(bronze: DataFrame) -> DataFrame:
    """Parse records like `typed_projection`, also keeping the raw `data` and `date_text` when the date is rejected."""
    typed_cols = _typed_columns(PITCH_FIELDS, strict=False)
    raw_cols = {"data": payload_variant(bronze), "date_text": F.col("game_date")}
    rejected_record_cols = {
        name: F.when(typed_cols["date_rejected"], value)
        for name, value in raw_cols.items()
    }
    return extract_raw_fields(bronze, PITCH_FIELDS, ["data", *LINEAGE]).withColumns(
        {**typed_cols, **rejected_record_cols}
    )


def accepted_records(bronze: DataFrame) -> DataFrame:
    """Return typed records, excluding those with an unparseable date, which could overwrite another game's pitches."""
    return (
        typed_projection(bronze).filter(~F.col("date_rejected")).drop("date_rejected")
    )


def extract_raw_dates(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Extract each record's unparsed game date as `date_text`, passing through the `carry` columns."""
    return extract_raw_fields(
        bronze, fields_for(["game_date"]), carry
    ).withColumnRenamed("game_date", "date_text")


def bronze_preview(bronze: DataFrame, rows: int = 20) -> DataFrame:
    """Return the most recently loaded records with a few extracted fields and a flag for failed numeric casts."""
    latest_df = (
        bronze.select(
            "file_name", "last_update_time", payload_json(bronze).alias("data")
        )
        .orderBy(F.desc("last_update_time"), "file_name", "data")
        .limit(rows)
    )
    preview_fields = fields_for(["pitch_no", "game_date", "pitcher_team", "rel_speed"])
    pitch_no = F.col("pitch_no")
    speed = F.col("rel_speed")
    return extract_raw_fields(latest_df, preview_fields, latest_df.columns).select(
        parse_int(pitch_no).alias("pitch_no"),
        "game_date",
        "pitcher_team",
        parse_double(speed).alias("release_speed"),
        (fails_to_parse(pitch_no, "int") | fails_to_parse(speed, "double")).alias(
            "cast_failed"
        ),
        *latest_df.columns,
    )
