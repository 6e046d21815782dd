"""Parse strings into typed values. Invalid input becomes null instead of raising an error."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from haulscope.schemas import READING_FIELDS, Field

# Accepted input formats. Spark's casts alone would also accept "1d", "0x1p3" or a
# date without a time component.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DOUBLE_PATTERN = (
    r"(?i)\A *[+-]?(?:(?:\d++\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity) *\z"
)
_NAN_PATTERN = r"(?i)\A *[+-]?nan *\z"

# One CSV field and its trailing comma: either quoted (inner quotes doubled) or unquoted.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD = r'(?s)\A".*"\z'


def parse_timestamp(text: Column) -> Column:
    """Parse a valid UTC timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def parse_double(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent, or case-insensitive nan, inf or infinity."""
    return when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double")).when(
        text.rlike(_NAN_PATTERN), float("nan")
    )


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return when(is_integer(text), text.try_cast("int"))


def parse_as(text: Column, type_name: str) -> Column:
    """Parse text as string, timestamp, double or int."""
    parsers = {
        "timestamp": parse_timestamp,
        "double": parse_double,
        "int": parse_integer,
    }
    return text if type_name == "string" else parsers[type_name](text)


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer of any size."""
    return text.rlike(_INTEGER_PATTERN)


def is_double(text: Column) -> Column:
    """Check whether :func:`parse_double` accepts the text."""
    return text.rlike(_DOUBLE_PATTERN) | text.rlike(_NAN_PATTERN)


def parse_reading(get_text: Callable[[Field], Column]) -> list[Column]:
    """Return a reading's ten typed columns; ``get_text`` maps each field to its raw string."""
    return [
        parse_as(get_text(field), field.type).alias(field.column)
        for field in READING_FIELDS
    ]


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into all of its fields, unquoted but otherwise unchanged.

    ``from_csv`` pads or truncates lines to fit its schema, which hides missing and extra fields.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(
        field.rlike(_QUOTED_FIELD), replace(inner, lit('""'), lit('"'))
    ).otherwise(field)
