"""Audits of the delivery log, which has one notification, with content, per file arrival in the landing folder.

Each audit projects only the values it needs before any shuffle, so file contents are never shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.columns import ColumnOrName
from platewise.functions.csv_text import (
    cell_count,
    header_line,
    is_non_blank,
    split_raw_lines,
    record_count,
    split_cells,
    strip_carriage_return,
)
from platewise.operators.merging import salted_left_join
from platewise.schema import PITCH_FIELDS
from platewise.session import materialize

LANDING_PATH_PREFIX = "/landing/"


def notice_file_name() -> Column:
    """Extract the file name from a notification's `file_path`."""
    return F.substring_index("file_path", "/", -1)


def _is_ingestible() -> Column:
    return F.col("file_path").rlike(
        rf"\A{re.escape(LANDING_PATH_PREFIX)}[^/._][^/]*\.csv\z"
    )


def first_arrivals(
    notifications: DataFrame, extra_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return `arrived_at` and `extra_cols` from the earliest notification for each ingestible `file_path`."""
    return (
        notifications.filter(_is_ingestible())
        .select("file_path", F.struct("arrived_at", *extra_cols).alias("notice"))
        .groupBy("file_path")
        .agg(F.min("notice").alias("notice"))
        .select("file_path", "notice.*")
    )


def file_lineage(notifications: DataFrame) -> DataFrame:
    """Return each arrival with its lineage metadata, `status`, ingested `records` and the file it is a `copy_of`.

    The status is `ingested` for the first arrival of an ingestible path, `already_read` for later ones and `ignored`
    for other paths. Contents are read once, and duplicate files are detected by their SHA-256 digest.
    """
    summaries = notifications.select(
        "file_path",
        "arrived_at",
        "file_modification_time",
        F.octet_length("content").cast("bigint").alias("file_size"),
        F.sha2("content", 256).alias("digest"),
        record_count(F.col("content")).alias("records"),
    )
    arrivals = materialize(summaries.distinct())
    ingested = first_arrivals(arrivals, ["digest", "records"])
    earliest_path = F.min_by("file_path", F.struct("arrived_at", "file_path"))
    copy_of = F.when(F.col("records") > 0, F.nullif("original", "file_path"))
    originals = ingested.groupBy("digest").agg(earliest_path.alias("original"))
    loads = salted_left_join(ingested, originals, ["digest"]).select(
        "file_path", "arrived_at", "records", copy_of.alias("copy_of")
    )
    status = (
        F.when(F.isnotnull("records"), "ingested")
        .when(_is_ingestible(), "already_read")
        .otherwise("ignored")
    )
    return (
        arrivals.drop("records")
        .join(loads, ["file_path", "arrived_at"], "left")
        .select(
            "file_path",
            "arrived_at",
            notice_file_name().alias("file_name"),
            "file_size",
            "file_modification_time",
            status.alias("status"),
            F.zeroifnull("records").alias("records"),
            "copy_of",
        )
    )


def header_drift(notifications: DataFrame) -> DataFrame:
    """Report each ingested file's `missing`, `extra` and `moved` headers, relative to those that silver expects.

    Order is compared only among the expected headers in the file, so extra or missing columns do not cause a move.
    """
    actual = F.col("names")
    expected = F.lit([field.header for field in PITCH_FIELDS])
    in_file_order = F.array_intersect(actual, expected)
    in_silver_order = F.array_intersect(expected, actual)
    drift_cols = {
        "missing": F.array_except(expected, actual),
        "extra": F.array_except(actual, expected),
        "moved": F.array_compact(
            F.zip_with(in_file_order, in_silver_order, lambda x, y: F.when(x != y, x))
        ),
    }
    column_no = F.nullifzero(F.array_position(actual, F.col("header"))).cast("int")
    return (
        first_arrivals(
            notifications, [header_line(F.col("content")).alias("header_line")]
        )
        .filter(F.isnotnull("header_line"))
        .withColumn("names", split_cells(F.col("header_line")))
        .withColumns(drift_cols)
        .unpivot(["file_path", "names"], list(drift_cols), "drift", "headers")
        .withColumn("header", F.explode("headers"))
        .select("file_path", "header", "drift", column_no.alias("column_no"))
    )


def ragged_csv_records(notifications: DataFrame) -> DataFrame:
    """Return records in ingested files whose cell count differs from the header's, with their line numbers."""
    content = F.col("content")
    line_text = F.col("line_text")
    ragged = (
        notifications.filter(_is_ingestible())
        .withColumn("header_line", header_line(content))
        .withColumn("header_cells", cell_count(F.col("header_line")))
        .select(
            "file_path",
            "arrived_at",
            "header_cells",
            F.posexplode(split_raw_lines(content)).alias("index", "line"),
        )
        .withColumn("line_no", F.col("index").cast("bigint") + 1)
        .withColumn("line_text", strip_carriage_return(F.col("line")))
        .withColumn("record_cells", cell_count(line_text))
        .filter(
            is_non_blank(line_text) & (F.col("record_cells") != F.col("header_cells"))
        )
    )
    return (
        ragged.join(
            first_arrivals(notifications), ["file_path", "arrived_at"], "left_semi"
        )
        .select("file_path", "line_no", "header_cells", "record_cells", "line_text")
        .distinct()
    )
