"""Split raw CSV file content into lines and cells.

Spark's CSV reader applies one fixed schema to all files by position, which silently misaligns values when a file's
columns are reordered. These expressions pair each line with its own file's header instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_CELL_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT})?[^,]*+)'
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_FIRST_NON_BLANK_LINE = rf"{_BYTE_ORDER_MARK}?+(?: *+\r?(?:\n|\z))*+([^\n]*+)"


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left after splitting CRLF-terminated text on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_raw_lines(content: Column) -> Column:
    """Split file content on LF after removing any leading byte-order mark."""
    return F.split(F.regexp_replace(content, _BYTE_ORDER_MARK, ""), "\n")


def is_non_blank(line: Column) -> Column:
    """Check whether a line is neither empty nor all spaces."""
    return F.trim(line) != ""


def header_line(content: Column) -> Column:
    """Return the file's first non-blank line, or null if there is none."""
    return F.nullif(
        strip_carriage_return(F.regexp_extract(content, _FIRST_NON_BLANK_LINE, 1)),
        F.lit(""),
    )


def record_count(content: Column) -> Column:
    """Count the records in a file, excluding the header and blank lines."""
    non_blank_lines = F.filter(
        split_raw_lines(content), lambda line: is_non_blank(strip_carriage_return(line))
    )
    return F.greatest(F.size(non_blank_lines) - 1, F.lit(0)).cast("bigint")


def _unquote(cell: Column) -> Column:
    quoted, suffix = (F.regexp_extract(cell, _QUOTED_CELL, group) for group in (1, 2))
    return F.when(
        cell.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(cell)


def _split_raw_cells(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL_AFTER_COMMA), 1)


def split_cells(line: Column) -> Column:
    """Split a line into untrimmed cells.

    A double-quoted cell may contain commas and doubled quotes; an unclosed quote extends to the end of the line.
    Nearly all lines have no quotes and take a fast path that skips the quote-handling regexes.
    """
    return F.when(
        line.contains('"'), F.transform(_split_raw_cells(line), _unquote)
    ).otherwise(F.split(line, ","))


def cell_count(line: Column) -> Column:
    """Count the cells in a line. For lines without quotes, count commas instead of splitting."""
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(line.contains('"'), F.size(_split_raw_cells(line))).otherwise(
        comma_count + 1
    )


def nullify_duplicate_headers(headers: Column) -> Column:
    """Replace duplicate names in a header array with null, keeping the first occurrence of each."""
    return F.transform(
        headers,
        lambda name, index: F.when(F.array_position(headers, name) == index + 1, name),
    )
