"""Parse text that must be exactly one valid JSON value.

``from_json`` is lenient in two ways: it ignores trailing content after the first value, and it
continues past a malformed field. To detect both, the text is parsed as the middle of a
three-element array, between two sentinels that contain its hash. The sentinels are parsed as the
first and third elements only if the text is one complete value, and any parse error is reported in
the corrupt record column.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from haulscope.schemas import build_raw_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_SENTINEL_KEY = "_seal"


def with_json_object(
    df: DataFrame, json_col: str, keys: Iterable[str], output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``; null unless it is one valid JSON object.

    The struct has a string field for each of ``keys``; other members are validated but dropped.
    Keys are case-sensitive, duplicate keys use the last value, and non-string values are returned
    as JSON text.
    """
    sentinel_checks = (
        f"get(_parsed.list, {i}).{_SENTINEL_KEY} = _hash" for i in (0, 2)
    )
    is_valid = f"_parsed.error IS NULL AND {' AND '.join(sentinel_checks)}"
    # The generator blocks predicate pushdown, so the JSON is parsed once per row rather than
    # again in every filter that references the result.
    value = expr(f"explode(array(if({is_valid}, get(_parsed.list, 1), NULL)))")
    return (
        df.withColumn("_hash", _hash(json_col))
        .withColumn(
            "_parsed",
            _parse_with_sentinel(
                json_col, col("_hash"), build_raw_schema([*keys, _SENTINEL_KEY])
            ),
        )
        .select(*df.columns, value.alias(output_col))
    )


def is_json_value(json_col: str) -> Column:
    """Return whether the column holds exactly one valid JSON value of any type; never null."""
    parsed = _parse_with_sentinel(json_col, _hash(json_col), StringType())
    start_matches, end_matches = (
        get(parsed["list"], i) == _build_sentinel(_hash(json_col)) for i in (0, 2)
    )
    return (parsed["error"].isNull() & start_matches & end_matches).eqNullSafe(True)


def number_text(member: Column, document: Column) -> Column:
    """Normalize a JSON member's text for numeric parsing.

    The parser turns an unquoted number that overflows a double into "Infinity", quotes included.
    A string with the same content would have needed an escaped quote in the document.
    """
    overflowed = member.isin('"Infinity"', '"-Infinity"') & ~document.contains(
        "Infinity\\"
    )
    return when(overflowed, btrim(member, lit('"'))).otherwise(member)


def _hash(json_col: str) -> Column:
    return xxhash64(json_col).cast("string")


def _build_sentinel(text_hash: Column) -> Column:
    return concat(lit(f'{{"{_SENTINEL_KEY}":"'), text_hash, lit('"}'))


def _parse_with_sentinel(
    json_col: str, text_hash: Column, element_type: DataType
) -> Column:
    sentinel = _build_sentinel(text_hash)
    wrapped = concat(
        lit('{"list":['), sentinel, lit(","), json_col, lit(","), sentinel, lit("]}")
    )
    schema = (
        StructType().add("list", ArrayType(element_type)).add("error", StringType())
    )
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
