"""Nightly job that merges all sources into a master history and rebuilds the refined tables."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from haulscope.functions.numbers import finite_or_null
from haulscope.operators.gazetteer import Gazetteer
from haulscope.plans.history import DEDUP_KEY
from haulscope.plans.readings import load_gazetteer
from haulscope.plans.refine import RefineResult, publish_refined
from haulscope.schemas import READING_COLUMNS, READING_FIELDS, Field
from haulscope.session import resolve_job_dir, materialize_with_metric, run_concurrently
from haulscope.sources.csv_export import parse_typed_rows
from haulscope.sources.tables import load, replace_table
from haulscope.sources.topic import decode_records

log = logging.getLogger(__name__)

MASTER_TABLE = "master_history"
QUARANTINE_TABLE = "quarantine"

# In ascending order of priority. Uploads rank highest because they contain corrections.
SOURCES = ("topic", "history", "upload")


def rebuild_master(
    history: DataFrame,
    csv_lines: DataFrame,
    messages: DataFrame,
    gazetteer: Gazetteer,
    out_dir: str,
) -> tuple[RefineResult, dict[tuple[str, str], int]]:
    """Overwrite the master history, its quarantine and the three refined tables in ``out_dir``.

    Deduplicates by asset and event time, keeping the highest-priority source's last line or row,
    or its first message. Readings with a null asset or time are quarantined. Also returns counts
    of ``kept``, ``superseded`` and ``set_aside`` readings, keyed by outcome and source.

    All input is read before any table is written. Failures are logged and re-raised.
    """
    earliest_first = struct(expr("~unix_micros(arrived_at)"), expr("~msg_offset"))
    try:
        merged, counts = _merge(
            _prepare_source_readings(
                parse_typed_rows(csv_lines), "upload", struct(lit(0), "line_id")
            ),
            _prepare_source_readings(history, "history", struct(lit(0), "reading_id")),
            _prepare_source_readings(decode_records(messages), "topic", earliest_first),
        )
        rows = merged.select("source", *READING_COLUMNS)
        master, _ = run_concurrently(
            history.sparkSession,
            lambda: replace_table(
                rows.filter(_has_dedup_key()), f"{out_dir}/{MASTER_TABLE}"
            ),
            lambda: replace_table(
                rows.filter(~_has_dedup_key()), f"{out_dir}/{QUARANTINE_TABLE}"
            ),
        )
        return publish_refined(master, gazetteer, out_dir), counts
    except Exception:
        log.exception("Rebuilding the master history in %s failed", out_dir)
        raise


def master_rebuild_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the upload and live feed into a deduplicated history, then build the refined tables."""
    table_names = ("telemetry", "telemetry_csv", "telemetry_topic")
    tables = (load(spark, data_dir, name) for name in table_names)
    gazetteer = load_gazetteer(spark, data_dir)
    refined, counts = rebuild_master(
        *tables, gazetteer, resolve_job_dir(spark, out_dir)
    )
    return refined.rows_with(counts)


def _has_dedup_key() -> Column:
    return col("asset_id").isNotNull() & col("event_time").isNotNull()


def _prepare_source_readings(
    readings: DataFrame, source: str, sort_key: Column
) -> DataFrame:
    """Null out empty strings and non-finite numbers; add a ``claim`` priority (highest wins)."""

    def clean_field(field: Field) -> Column:
        value = col(field.column).cast(field.type)
        if field.type == "string":
            return when(value != "", value)
        return finite_or_null(value) if field.type == "double" else value

    tiebreaker = sort_key.cast("struct<first: bigint, second: bigint>").alias(
        "in_source"
    )
    return readings.select(
        lit(source).alias("source"),
        struct(lit(SOURCES.index(source)).alias("trust"), tiebreaker).alias("claim"),
        *(clean_field(field).alias(field.column) for field in READING_FIELDS),
    )


def _merge(*source_dfs: DataFrame) -> tuple[DataFrame, dict[tuple[str, str], int]]:
    """Deduplicate and count outcomes in one aggregation. Each null-key row is its own group."""
    payload = struct(
        "source", *(name for name in READING_COLUMNS if name not in DEDUP_KEY)
    )
    merged = (
        reduce(DataFrame.union, source_dfs)
        .groupBy(*DEDUP_KEY, when(~_has_dedup_key(), col("claim")))
        .agg(
            max_by(payload, "claim").alias("winner"),
            *(count_if(col("source") == source).alias(source) for source in SOURCES),
        )
        .select(*DEDUP_KEY, "winner.*", *SOURCES)
    )
    count_exprs = {}
    for source in SOURCES:
        is_from_source = col("source") == source
        count_exprs["kept", source] = count_if(is_from_source & _has_dedup_key())
        count_exprs["set_aside", source] = count_if(is_from_source & ~_has_dedup_key())
        count_exprs["superseded", source] = zeroifnull(F.sum(source)) - count_if(
            is_from_source
        )
    materialized, counts = materialize_with_metric(
        merged, struct(*count_exprs.values())
    )
    return materialized, dict(zip(count_exprs, counts, strict=True))
