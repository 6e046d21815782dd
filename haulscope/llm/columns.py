"""Column expressions for text processing. All of them run inside the JVM."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

# Word delimiters, each set written as the body of a regex character class. Characters are listed
# individually because Java matches those with a lookup table but checks ranges sequentially.
WHITE_SPACE = r"\x20\t\n\x0B\f\r"
ASCII_NON_ALPHANUMERIC = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

# Sorted, disjoint ranges of zero-based word indices; ``stop`` is exclusive.
SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, delimiters: str = WHITE_SPACE) -> Column:
    """Split ``text`` into words on ``delimiters``. Null input returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(f"[^{delimiters}]+"), 0)


def word_count(text: Column, delimiters: str = WHITE_SPACE) -> Column:
    """Count the words in ``text``, as defined by :func:`split_words`."""
    return size(split_words(text, delimiters)).cast("long")


def span(start: Column, stop: Column) -> Column:
    """Build a struct matching the element type of :data:`SPANS_SCHEMA`."""
    return struct(start.cast("int").alias("start"), stop.cast("int").alias("stop"))


def count_span_words(spans: Column) -> Column:
    """Count the words covered by ``spans``."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, s: total + s.stop - s.start
    )


def remove_spans(text: Column, spans: Column, delimiters: str = WHITE_SPACE) -> Column:
    """Remove the words in ``spans`` from ``text``. Other words keep their trailing delimiters."""

    def join_remaining(words: Column) -> Column:
        segments = zip_with(
            array_prepend(spans["stop"], 0),
            array_append(spans["start"], size(words)),
            lambda start, stop: array_join(F.slice(words, start + 1, stop - start), ""),
        )
        return array_join(segments, "")

    tokens = regexp_extract_all(
        text, lit(f"[{delimiters}]*+[^{delimiters}]++[{delimiters}]*+"), 0
    )
    # Passing the tokens as a lambda argument splits the text once instead of once per span.
    return when(size(spans) > 0, transform(array(tokens), join_remaining)[0]).otherwise(
        text
    )


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name clashes with operator columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or overwriting ``outputs`` by name."""
    row = col("row")
    for name, value in outputs.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
