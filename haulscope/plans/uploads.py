"""CSV upload ingestion, validation and schema inference."""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from haulscope.functions.parsing import is_double, is_integer, parse_timestamp
from haulscope.schemas import READING_COLUMNS, READING_FIELDS, READING_HEADERS
from haulscope.session import resolve_job_dir, materialize, run_concurrently
from haulscope.sources.csv_export import (
    data_rows,
    non_empty_field_text,
    read_upload,
    parse_typed_rows,
)
from haulscope.sources.tables import load, replace_table_with_count, replace_table

log = logging.getLogger(__name__)

# Maps each reject reason, in validation order, to the summary column that counts it.
REJECT_REASON_COLUMNS = {
    "short_row": "short_rows",
    "long_row": "long_rows",
    "no_asset": "no_asset",
    "bad_time": "bad_time",
    "bad_number": "bad_number",
}

# Bit flags for the inferable types, narrowest first. A value's mask has a bit set for each
# compatible type.
_INT, _BIGINT, _DOUBLE, _TIMESTAMP = 1, 2, 4, 8
_TYPE_BIT = {"int": _INT, "bigint": _BIGINT, "double": _DOUBLE, "timestamp": _TIMESTAMP}


def ingest_export(readings: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the ``readings`` table in ``out_dir`` with an export and log the row count."""
    written_df, row_count = replace_table_with_count(readings, f"{out_dir}/readings")
    log.info("Read %d rows into %s/readings", row_count, out_dir)
    return written_df


def validate_rows(
    lines: DataFrame, headers: Sequence[str] = READING_HEADERS
) -> DataFrame:
    """Parse data rows into typed columns and add a reject ``reason``, null for valid rows."""
    invalid_number_checks = (
        non_empty_field_text(field, headers).isNotNull() & col(field.column).isNull()
        for field in READING_FIELDS
        if field.type in ("double", "int")
    )
    reason = (
        when(size("fields") < len(headers), "short_row")
        .when(size("fields") > len(headers), "long_row")
        .when(col("asset_id").isNull(), "no_asset")
        .when(col("event_time").isNull(), "bad_time")
        .when(reduce(or_, invalid_number_checks), "bad_number")
    )
    # The explode blocks predicate pushdown on the reason, which would split and parse the line again.
    validated_df = parse_typed_rows(lines, headers).withColumn(
        "reason", explode(array(reason))
    )
    return validated_df.drop("fields")


def validate_upload(
    lines: DataFrame, out_dir: str, headers: Sequence[str] = READING_HEADERS
) -> DataFrame:
    """Write the tables ``good_rows`` and ``quarantine``, and count each file's rows by outcome."""

    # Build a separate plan per write. Two threads optimizing the same plan over an in-memory table
    # would share the lambda variable used to unquote fields and race on its value.
    def write_rows(table: str, condition: str, *columns: str) -> DataFrame:
        df = (
            validate_rows(lines, headers)
            .filter(condition)
            .select("file_name", "line_no", *columns)
        )
        return replace_table(df, f"{out_dir}/{table}")

    valid_df, rejected_df = run_concurrently(
        lines.sparkSession,
        lambda: write_rows("good_rows", "reason IS NULL", *READING_COLUMNS),
        lambda: write_rows("quarantine", "reason IS NOT NULL", "raw_line", "reason"),
    )

    # Count from the written tables, and union in the raw lines to include files with no data rows.
    outcomes = (
        valid_df.select("file_name", lit("good").alias("reason"))
        .union(rejected_df.select("file_name", "reason"))
        .unionByName(lines.select("file_name"), allowMissingColumns=True)
    )
    count_cols = REJECT_REASON_COLUMNS | {"good": "good_rows"}
    return outcomes.groupBy("file_name").agg(
        count("reason").alias("data_rows"),
        *(
            count_if(col("reason") == reason).alias(name)
            for reason, name in count_cols.items()
        ),
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer each field's narrowest compatible type, per file and across all files.

    Each value maps to a bitmask of its compatible types, so types merge with a bitwise AND.
    """
    summaries = (
        struct(
            lit(field.header).alias("field"),
            count(field.column).alias("filled"),
            bit_and(_compatible_types_mask(col(field.column))).alias("file_mask"),
        )
        for field in READING_FIELDS
    )
    file_stats = materialize(
        data_rows(lines)
        .withColumns(
            {field.column: non_empty_field_text(field) for field in READING_FIELDS}
        )
        .groupBy("file_name")
        .agg(array(*summaries).alias("summaries"))
        .select("file_name", inline("summaries"))
    )
    # Small enough to broadcast: one row for each of the ten fields.
    overall_masks = file_stats.groupBy("field").agg(
        bit_and("file_mask").alias("overall_mask")
    )
    return file_stats.join(broadcast(overall_masks), "field").select(
        "file_name",
        "field",
        "filled",
        _narrowest_type("file_mask").alias("inferred_type"),
        _narrowest_type("overall_mask").alias("overall_type"),
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the uploaded CSV export into a typed Parquet table of readings."""
    readings = read_upload(
        load(spark, data_dir, "telemetry_csv"), resolve_job_dir(spark)
    )
    return ingest_export(readings, resolve_job_dir(spark, out_dir))


def csv_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate an upload: quarantine invalid lines with a reason and count each file's rows."""
    return validate_upload(
        load(spark, data_dir, "telemetry_csv"), resolve_job_dir(spark, out_dir)
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV field's type per file and overall, to show which files cause schema drift."""
    return infer_field_types(load(spark, data_dir, "telemetry_csv"))


def _compatible_types_mask(text: Column) -> Column:
    integer_mask = (
        when(text.try_cast("int").isNotNull(), _INT | _BIGINT | _DOUBLE)
        .when(text.try_cast("bigint").isNotNull(), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    return (
        when(is_integer(text), integer_mask)
        .when(is_double(text), _DOUBLE)
        .when(parse_timestamp(text).isNotNull(), _TIMESTAMP)
        .when(text.isNotNull(), 0)
    )


def _narrowest_type(mask: str) -> Column:
    candidates = (
        when(col(mask).bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BIT.items()
    )
    return coalesce(*candidates, lit("string"))
