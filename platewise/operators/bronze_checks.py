"""Bronze data quality checks: profile the raw records and report data that casting or merging would lose."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.errors import DataQualityError
from platewise.functions.cells import fails_to_parse, parse_game_date
from platewise.functions.columns import lookup
from platewise.functions.payload import payload_map
from platewise.operators.merging import group_by_key
from platewise.operators.projection import (
    accepted_records,
    extract_raw_dates,
    explode_payload,
)
from platewise.schema import PITCH, PITCH_FIELDS, PITCH_KEY, Columns
from platewise.session import create_literal_df

# Maximum lag in days (inclusive) from game date to load for the `on_time` and `late` classes.
ON_TIME_DAYS = 7
LATE_DAYS = 30

ARRIVAL_COUNTS: Columns = {
    "file_batch_time": "timestamp",
    "game_date": "date",
    "records": "bigint",
}

_SECONDS_PER_DAY = 86_400


def payload_key_inventory(bronze: DataFrame) -> DataFrame:
    """Profile each payload key: record, non-null and file counts, first and last load time, and silver column."""
    return (
        explode_payload(bronze, ["file_path", "file_batch_time"])
        .groupBy(F.col("header").alias("payload_key"))
        .agg(
            F.count("*").alias("records"),
            F.count("cell_text").alias("filled"),
            F.count_distinct("file_path").alias("files"),
            F.min("file_batch_time").alias("first_seen"),
            F.max("file_batch_time").alias("last_seen"),
        )
        .withColumn(
            "silver_column",
            lookup(
                "payload_key", {field.header: field.column for field in PITCH_FIELDS}
            ),
        )
    )


def _validate_cell_types(
    bronze: DataFrame, types: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return the cells of fields with the given types, adding `target_type` and a `fails` flag for parse failures."""
    header, text = F.col("header"), F.col("cell_text")
    has_type = {
        dtype: header.isin(
            [field.header for field in PITCH_FIELDS if field.type == dtype]
        )
        for dtype in types
    }
    target_type = F.coalesce(*(F.when(has_type[dtype], dtype) for dtype in types))
    cast_failed = F.coalesce(
        *(F.when(has_type[dtype], fails_to_parse(text, dtype)) for dtype in types)
    )
    cells = explode_payload(bronze, carry).withColumns(
        {"target_type": target_type, "fails": cast_failed}
    )
    return cells.filter(F.isnotnull("target_type"))


def numeric_cast_losses(bronze: DataFrame) -> DataFrame:
    """Count, per numeric field, the records whose value is absent, null, parsed or lost to a failed cast."""
    types = ("double", "int")
    text = F.col("cell_text")
    cast_failed = F.col("fails")
    is_lost = F.isnotnull("lost_text")
    field_stats = (
        _validate_cell_types(bronze, types)
        .groupBy("header", F.when(cast_failed, text).alias("lost_text"))
        .agg(
            F.count("*").alias("cells"),
            F.count(text).alias("filled"),
            F.count_if(F.lower(F.trim(text)) == "nan").alias("nans"),
        )
        .groupBy("header")
        .agg(
            F.sum("cells").alias("present"),
            F.sum("filled").alias("filled"),
            F.sum(F.when(is_lost, F.col("cells"))).alias("lost"),
            F.sum("nans").alias("parsed_nan"),
            F.min_by(
                "lost_text", F.when(is_lost, F.struct(F.negative("cells"), "lost_text"))
            ).alias("top_lost_text"),
        )
    )
    fields = [
        (field.header, field.type) for field in PITCH_FIELDS if field.type in types
    ]
    total_count = bronze.select(F.count("*")).scalar()
    present_count = F.col("present")
    non_null_count = F.col("filled")
    return (
        create_literal_df(
            bronze.sparkSession, fields, {"header": "string", "target_type": "string"}
        )
        .join(F.broadcast(field_stats), "header", "left")
        .fillna(0)
        .select(
            "header",
            "target_type",
            (total_count - present_count).alias("key_absent"),
            (present_count - non_null_count).alias("null_cells"),
            (non_null_count - F.col("lost")).alias("parsed"),
            "lost",
            "parsed_nan",
            "top_lost_text",
        )
    )


def strict_cast_failures(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Count each value that fails to cast, per file and header. With `strict`, raise if any are found."""
    failures = (
        _validate_cell_types(bronze, ["double", "int", "date"], ["file_path"])
        .filter("fails")
        .groupBy("file_path", "header", "cell_text", "target_type")
        .agg(F.count("*").alias("records"))
    )
    if strict and (row := failures.first()):
        raise DataQualityError(
            f"{row.file_path}, {row.header}: {row.cell_text!r} is not a valid {row.target_type}."
        )
    return failures


def game_date_validation(bronze: DataFrame) -> DataFrame:
    """Return each distinct raw game date string with its parsed date, `status`, and record and file counts."""
    status = (
        F.when(F.isnull("date_text"), "missing")
        .when(F.isnull("game_date"), "invalid")
        .otherwise("valid")
    )
    return (
        extract_raw_dates(bronze, ["file_path"])
        .groupBy("date_text")
        .agg(
            F.count("*").alias("records"), F.count_distinct("file_path").alias("files")
        )
        .withColumn("game_date", parse_game_date(F.col("date_text")))
        .select("date_text", "game_date", status.alias("status"), "records", "files")
    )


def pitch_key_collisions(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Find pitch keys that are duplicated within a load. With `strict`, raise if any are found.

    `editions` counts the distinct versions of a record. One means harmless exact duplicates; more means that the
    merge keeps the record from `winning_file` and discards the conflicting values.
    """
    non_key_values = F.struct(*(column for column in PITCH if column not in PITCH_KEY))
    collisions = (
        group_by_key(
            accepted_records(bronze).withColumn("edition", non_key_values),
            ["file_batch_time", *PITCH_KEY],
        )
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("edition").alias("editions"),
            F.count_distinct("file_path").alias("files"),
            F.max_by(
                "file_path", F.struct("file_modification_time", "file_path")
            ).alias("winning_file"),
        )
        .filter(F.col("records") > 1)
        .drop("key_hash")
    )
    if strict and (row := collisions.first()):
        key = {column: row[column] for column in PITCH_KEY}
        raise DataQualityError(
            f"The load of {row.file_batch_time} has {row.records} records for the pitch {key}."
        )
    return collisions


def arrival_counts(bronze: DataFrame) -> DataFrame:
    """Count records per load and game date. Results from separate batches can be unioned for `arrival_lag`."""
    return (
        extract_raw_dates(bronze, ["file_batch_time"])
        .groupBy("file_batch_time", "date_text")
        .agg(F.count("*").alias("records"))
        .select(
            "file_batch_time",
            parse_game_date(F.col("date_text")).alias("game_date"),
            "records",
        )
    )


def arrival_lag(counts: DataFrame) -> DataFrame:
    """Report the record count, distinct game date count and maximum lag in UTC days, per load and lag class."""
    lag = (
        F.floor(F.unix_seconds("file_batch_time") / _SECONDS_PER_DAY)
        - F.unix_date("game_date")
    ).cast("int")
    lag_class = (
        F.when(F.isnull(lag), "unknown")
        .when(lag < 0, "future")
        .when(lag <= ON_TIME_DAYS, "on_time")
        .when(lag <= LATE_DAYS, "late")
        .otherwise("very_late")
    )
    return counts.groupBy("file_batch_time", lag_class.alias("lag_class")).agg(
        F.sum("records").alias("records"),
        F.count_distinct("game_date").alias("game_dates"),
        F.max(lag).alias("max_lag_days"),
    )


def incomplete_files(bronze: DataFrame) -> DataFrame:
    """Return each `file_path` with a payload missing a pitch header. A header with a null value counts as present."""
    missing_headers = F.array_except(
        F.lit([field.header for field in PITCH_FIELDS]), F.map_keys(payload_map(bronze))
    )
    return bronze.filter(F.size(missing_headers) > 0).select("file_path").distinct()
