"""Read and write the CSV export, either as files or as a line table with one row per line.

The ``headers`` parameter lists the export's columns in order. Fields are resolved by name, so extra
columns are allowed and missing fields are null.

Files are read as text and split by the same expression as a line table, so both give the same rows.
Line endings may be LF or CRLF.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    get,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    substring_index,
    trim,
    when,
)

from haulscope.functions.parsing import split_csv_line, parse_reading
from haulscope.operators.skew import Lookup
from haulscope.operators.timeline import Timeline
from haulscope.schemas import READING_COLUMNS, READING_HEADERS, Field
from haulscope.session import materialize

# Restored files are split into parts of this many lines, so no single task writes a huge file.
LINES_PER_PART = 1_000_000

# Partition column in which restore_files() stores a hash of the uploaded file's name.
_RESTORED_FROM = "restored_from"


def read_headers(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of the CSV files at ``path``."""
    return _csv_reader(spark).option("recursiveFileLookup", True).csv(path).columns


def read_export(
    spark: SparkSession, path: str, headers: Sequence[str] = READING_HEADERS
) -> DataFrame:
    """Read CSV files as typed readings with their ``file_name``. A header mismatch fails the job.

    Fields are read as strings and cast afterwards, so a malformed value does not discard the whole
    row, and files follow the same casting rules as messages on the topic.
    """
    raw_df = spark.read.text(path, lineSep="\n")
    file_name_col = (
        _RESTORED_FROM if _RESTORED_FROM in raw_df.columns else "_metadata.file_name"
    )
    lines = raw_df.select(
        "_metadata.file_path",
        col(file_name_col).alias("file_name"),
        (col("_metadata.file_block_start") == 0).alias("in_first_block"),
        _line_text(),
    )
    body_df = _drop_header_lines(lines, headers).withColumn("line_no", lit(None))
    return parse_typed_rows(body_df, headers).select("file_name", *READING_COLUMNS)


def read_upload(lines: DataFrame, path: str) -> DataFrame:
    """Restore a line table to ``path`` and run :func:`read_export`, keeping original file names."""
    readings_df = read_export(lines.sparkSession, restore_files(lines, path))
    hashed_df = readings_df.withColumn(
        "name_hash", substring_index("file_name", "@", 1)
    )
    name_lookup = Lookup(
        lines.select(_file_name_hash(), "file_name").distinct(), ["name_hash"]
    )
    return name_lookup.attach(hashed_df.drop("file_name")).select(
        "file_name", *READING_COLUMNS
    )


def read_export_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with any header, inferring the schema in an extra pass over the data."""
    return _csv_reader(spark).option("inferSchema", True).csv(path).drop(_RESTORED_FROM)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as a line table: ``line_id``, ``file_name``, ``line_no`` and ``raw_line``.

    Large files are read as blocks in parallel. One pass counts the lines per block; a line's number
    is then the line count of earlier blocks plus its position in its own block. Files are ordered
    by path.
    """
    block_key = ["file_path", "file_block_start"]
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_name",
        _line_text(),
        monotonically_increasing_id().alias("read_order"),
    )
    lines = materialize(lines)
    blocks_df = materialize(
        lines.groupBy(block_key).agg(
            count("*").alias("lines"), F.max("read_order").alias("last")
        )
    )
    file_timeline = Timeline(key=("file_path",), order=("file_block_start",))
    export_timeline = Timeline(key=(), order=tuple(block_key))
    blocks_df = file_timeline.with_running(blocks_df, sums={"last_no": col("lines")})
    blocks_df = export_timeline.with_running(
        materialize(blocks_df), sums={"last_id": col("lines")}
    )

    offset_from_end = col("last") - col("read_order")
    return (
        Lookup(blocks_df, block_key)
        .attach(lines, "inner")
        .select(
            (col("last_id") - offset_from_end).alias("line_id"),
            "file_name",
            (col("last_no") - offset_from_end).alias("line_no"),
            "raw_line",
        )
    )


def data_rows(lines: DataFrame) -> DataFrame:
    """Drop header and blank lines, and split the rest into a ``fields`` array."""
    is_data = ~col("line_no").eqNullSafe(1) & (trim("raw_line") != "")
    return lines.filter(is_data).withColumn("fields", split_csv_line(col("raw_line")))


def non_empty_field_text(
    field: Field, headers: Sequence[str] = READING_HEADERS
) -> Column:
    """Return the raw string value of ``field`` in a data row, or null if it is empty or missing."""
    if field.header not in headers:
        return _null_string()
    return expr(f"nullif(get(fields, {headers.index(field.header)}), '')")


def parse_typed_rows(
    lines: DataFrame, headers: Sequence[str] = READING_HEADERS
) -> DataFrame:
    """Return :func:`data_rows` with the ten typed reading columns added."""
    return data_rows(lines).select(
        "*", *parse_reading(lambda field: non_empty_field_text(field, headers))
    )


def restore_files(lines: DataFrame, path: str) -> str:
    """Write a line table back to CSV files in the new directory ``path``, and return that path."""
    lines = lines.withColumn("part", floor(col("line_no") / LINES_PER_PART))
    partition_col = concat_ws("@", _file_name_hash(), "part").alias(_RESTORED_FROM)
    header_line = lit(",".join(READING_HEADERS)).alias("raw_line")

    headers = (
        lines.select("file_name", "part").distinct().select(partition_col, header_line)
    )
    body_df = lines.filter(col("line_no") != 1).select(
        partition_col, "line_no", "raw_line"
    )
    (
        body_df.unionByName(headers, allowMissingColumns=True)
        .repartition(_RESTORED_FROM)
        .sortWithinPartitions(_RESTORED_FROM, asc_nulls_first("line_no"))
        .drop("line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(_RESTORED_FROM)
        .text(path, lineSep="\r\n")
    )
    return path


def _file_name_hash() -> Column:
    return md5("file_name").alias("name_hash")


def _line_text() -> Column:
    return expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS raw_line"
    )


def _drop_header_lines(lines: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Validate and drop each file's header, returning ``file_name`` and ``raw_line`` for the rest.

    Line numbers are not available here, so every line in a file's first block that matches the
    header is filtered out. A separate scan of only those blocks checks that the first line is the
    header and adds any later matches back.
    """
    column_patterns = (f'(?:{name}|"{name}")' for name in map(re.escape, headers))
    is_header = col("raw_line").rlike(rf"(?i)\A{','.join(column_patterns)}\z")
    header_match = when(is_header, struct("place", "raw_line"))
    error_message = concat(
        lit("The header does not conform to the declared one in "), "file_path"
    )
    validated_matches = when(
        col("first_place") == get("found", 0)["place"], col("found")
    ).otherwise(raise_error(error_message))
    repeated_headers_df = (
        lines.filter("in_first_block")
        .withColumn("place", monotonically_increasing_id())
        .groupBy("file_path", "file_name")
        .agg(
            F.min("place").alias("first_place"),
            sort_array(collect_list(header_match)).alias("found"),
        )
        .select("file_name", "first_place", inline(validated_matches))
        .filter("place > first_place")
    )
    body_df = lines.filter(~(col("in_first_block") & is_header))
    return body_df.select("file_name", "raw_line").union(
        repeated_headers_df.select("file_name", "raw_line")
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # Disable column pruning: the parser can misalign when skipping a field of one doubled quote.
    return spark.read.options(header=True, escape='"', columnPruning=False)


def _null_string() -> Column:
    return lit(None).cast("string")
