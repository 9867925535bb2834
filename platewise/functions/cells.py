"""Parse CSV cell text into typed values.

Spark's casts accept more than a tracking export should contain (`1d`, `0x1p3`, tabs, a time after a date), so each
cast is guarded by a regex for the allowed format. Invalid text becomes null regardless of the ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType

# Accepted formats per type. Numbers may have surrounding spaces; dates must be exactly M/d/yyyy.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DOUBLE_PATTERN = r"\A *+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:nan|[+-]?inf(?:inity)?)) *+\z"
DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, returning null if invalid. `1.0` is rejected."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(IntegerType()))


def parse_double(text: Column) -> Column:
    """Parse a double, returning null if invalid. `NaN` and `Inf` are accepted; `NA` and blanks are not."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast(DoubleType()))


def parse_game_date(text: Column) -> Column:
    """Parse an M/d/yyyy date, returning null if it is malformed or not a valid calendar date."""
    return F.when(
        text.rlike(DATE_PATTERN),
        F.regexp_replace(text, DATE_PATTERN, "$3-$1-$2").try_cast(DateType()),
    )


_PARSERS = {"int": parse_int, "double": parse_double, "date": parse_game_date}


def parse(text: Column, sql_type: str) -> Column:
    """Parse text as `sql_type`, returning null if invalid. Strings pass through unchanged."""
    return text if sql_type == "string" else _PARSERS[sql_type](text)


def fails_to_parse(text: Column, sql_type: str) -> Column:
    """Check whether a cell is non-null but cannot be parsed as `sql_type`."""
    return F.isnotnull(text) & F.isnull(parse(text, sql_type))


def parse_strict(text: Column, sql_type: str, location: Column) -> Column:
    """Parse like `parse`, but fail the query on invalid text with an error prefixed by the cell's `location`."""
    message = F.format_string(f'%s: "%s" is not a valid {sql_type}', location, text)
    return F.when(fails_to_parse(text, sql_type), F.raise_error(message)).otherwise(
        parse(text, sql_type)
    )
