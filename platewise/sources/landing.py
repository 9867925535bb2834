"""Read CSV files from the landing folder, parsing each with its own header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.csv_text import (
    nullify_duplicate_headers,
    is_non_blank,
    split_cells,
    strip_carriage_return,
)
from platewise.functions.payload import variant_pack
from platewise.session import materialize
from platewise.sources import files
from platewise.sources.tables import ANY_FILE_AGE

# Broadcast a batch's headers if their total size is within this limit; otherwise use a shuffle join.
MAX_BROADCAST_HEADER_BYTES = 16 * 2**20

# The shuffle join distributes each file's lines in chunks of roughly this many bytes.
_PART_BYTES = 64 * 2**20


def _decode_uri(uri_column: str) -> Column:
    return F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))


def stream_lines(spark: SparkSession, folder: str, max_files: int) -> DataFrame:
    """Stream the lines of each new `*.csv` file directly in `folder`, with file metadata in the `file` column.

    Hidden files, subfolders and overwrites of already processed paths are skipped. Files are read line by line
    so that Spark can split a large file across tasks.
    """
    files.require_decodable_names(spark, folder)
    prefix = F.lit(f"{files.qualify_path(spark, folder).rstrip('/')}/")
    return (
        spark.readStream.options(
            pathGlobFilter="[!._]*.csv",
            recursiveFileLookup=True,
            maxFileAge=ANY_FILE_AGE,
            maxFilesPerTrigger=max_files,
        )
        .text(folder, lineSep="\n")
        .filter(
            _decode_uri("_metadata.file_path")
            == F.concat(prefix, _decode_uri("_metadata.file_name"))
        )
        .select(
            F.col("_metadata").alias("file"),
            strip_carriage_return(F.col("value")).alias("line"),
        )
    )


def _with_line_position(lines_df: DataFrame) -> DataFrame:
    """Return non-blank lines with a `position` that increases within each file and is stable across scans."""
    position = F.struct(
        "file.file_block_start", F.monotonically_increasing_id().alias("row")
    )
    positioned_df = lines_df.withColumns(
        {"file_uri": F.col("file.file_path"), "position": position}
    )
    return positioned_df.filter(is_non_blank(F.col("line")))


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return the header and file metadata for each file in a `stream_lines` batch.

    On its own, `min` over strings forces a sort-based aggregation of every line. Using `collect_set` for the file
    size, which is constant per file, switches Spark to a hash aggregation that keeps only one line per file.
    """
    return (
        _with_line_position(lines_df)
        .groupBy("file_uri", "file.file_name", "file.file_modification_time")
        .agg(
            F.min(F.struct("position", "line")).alias("top"),
            F.collect_set("file.file_size")[0].alias("file_size"),
        )
        .select(
            "file_uri",
            F.col("top.position").alias("header_position"),
            F.col("top.line").alias("header_line"),
            F.floor(F.col("file_size") / _PART_BYTES).alias("last_part"),
            _decode_uri("file_uri").alias("file_path"),
            _decode_uri("file_name").alias("file_name"),
            "file_size",
            "file_modification_time",
        )
    )


def parse_csv_records(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse the files in `headers_df` into one row per record, with a `data` payload and file metadata columns."""
    headers_df = materialize(headers_df)
    metadata_columns = headers_df.drop(
        "file_uri", "header_position", "header_line", "last_part"
    ).columns
    header_size = F.octet_length(F.concat("header_line", "file_uri")) * (
        F.col("last_part") + 1
    )
    (header_bytes,) = headers_df.agg(F.zeroifnull(F.sum(header_size))).first()
    lookup_df = (
        headers_df.withColumn("cells", split_cells(F.col("header_line")))
        .select(
            "file_uri",
            "header_position",
            "last_part",
            nullify_duplicate_headers(F.col("cells")).alias("names"),
            *metadata_columns,
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), "last_part")))
    )
    return (
        _with_line_position(lines_df)
        .select(
            "file_uri",
            "position",
            "line",
            F.floor(F.col("file.file_block_start") / _PART_BYTES).alias("part"),
        )
        .join(
            (
                F.broadcast(lookup_df)
                if header_bytes <= MAX_BROADCAST_HEADER_BYTES
                else lookup_df
            ),
            ["file_uri", "part"],
        )
        .filter(F.col("position") > F.col("header_position"))
        .select(
            variant_pack(F.col("names"), split_cells(F.col("line"))).alias("data"),
            *metadata_columns,
        )
    )
