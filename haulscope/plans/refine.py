"""Batch job that builds the three refined tables from the raw CSV export, parsing it only once."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from haulscope.functions.rules import has_reason, is_delayed
from haulscope.operators.gazetteer import Gazetteer
from haulscope.plans.delays import REASON_COLUMN, TOP_DELAYS_TABLE, select_top_reasons
from haulscope.plans.readings import load_gazetteer
from haulscope.plans.report import SECTIONS
from haulscope.plans.routes import ROUTE_RANKINGS_TABLE, mean_wait, rank_slowest_places
from haulscope.plans.scores import (
    ASSET_SCORES_TABLE,
    scores_from_totals,
    usage_totals_aggs,
)
from haulscope.schemas import READING_HEADERS
from haulscope.session import resolve_job_dir, materialize_with_metric, run_concurrently
from haulscope.sources.csv_export import read_export, restore_files
from haulscope.sources.tables import load, replace_table

log = logging.getLogger(__name__)

_COUNT_SCHEMA = "struct<result: string, label: string, total: bigint>"


@dataclass(frozen=True)
class RefineResult:
    """Input row count and output tables of a batch run. ``tables`` is keyed by table name."""

    rows_read: int
    tables: dict[str, DataFrame]

    def rows_with(self, counts: Mapping[tuple[str, str | None], int]) -> DataFrame:
        """Union the output tables in their common schema, plus a row per (result, label) count."""
        outputs = [
            section.in_common_form(self.tables[section.table]) for section in SECTIONS
        ]
        structs = (
            struct(*map(lit, (*key, n))).cast(_COUNT_SCHEMA)
            for key, n in counts.items()
        )
        count_rows = (
            outputs[0]
            .sparkSession.range(1, numPartitions=1)
            .select(inline(array(*structs)))
        )
        return reduce(DataFrame.union, outputs).unionByName(
            count_rows, allowMissingColumns=True
        )


def publish_refined(
    readings: DataFrame, gazetteer: Gazetteer, out_dir: str
) -> RefineResult:
    """Fully aggregate ``readings`` before overwriting the three result tables in ``out_dir``."""
    rows_read, results = _summarize(readings, gazetteer)
    writes = (
        partial(replace_table, results[name], f"{out_dir}/{name}") for name in results
    )
    tables = dict(
        zip(results, run_concurrently(readings.sparkSession, *writes), strict=True)
    )
    log.info(
        "Read %d rows and replaced %s in %s", rows_read, ", ".join(tables), out_dir
    )
    return RefineResult(rows_read, tables)


def run_refine(
    spark: SparkSession,
    raw_path: str,
    gazetteer: Gazetteer,
    out_dir: str,
    headers: Sequence[str] = READING_HEADERS,
) -> RefineResult:
    """Read the CSV files at ``raw_path`` and overwrite the three result tables in ``out_dir``.

    The export is fully aggregated before any table is written, so unreadable input leaves
    previous results intact. Failures are logged with their cause and re-raised.
    """
    try:
        return publish_refined(
            read_export(spark, raw_path, headers), gazetteer, out_dir
        )
    except Exception:
        log.exception("The batch run over %s failed", raw_path)
        raise


def batch_refine_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refine the uploaded CSV export and return all output rows plus the input row count."""
    raw_path, gazetteer = run_concurrently(
        spark,
        partial(
            restore_files,
            load(spark, data_dir, "telemetry_csv"),
            resolve_job_dir(spark),
        ),
        partial(load_gazetteer, spark, data_dir),
    )
    refined = run_refine(spark, raw_path, gazetteer, resolve_job_dir(spark, out_dir))
    return refined.rows_with({("ingest", None): refined.rows_read})


def _summarize(
    readings: DataFrame, gazetteer: Gazetteer
) -> tuple[int, dict[str, DataFrame]]:
    """Aggregate by asset, reason and place using grouping sets, so the input is parsed once."""
    keys = ["asset_id", REASON_COLUMN, "city"]
    labelled = gazetteer.label(
        readings.withColumn(
            REASON_COLUMN, when(is_delayed() & has_reason(), col(REASON_COLUMN))
        )
    )
    grouped_by = coalesce(*(when(grouping(key) == 0, key) for key in keys))
    totals, rows_read = materialize_with_metric(
        labelled.groupingSets([[key] for key in keys], *keys).agg(
            grouped_by.alias("grouped_by"), *usage_totals_aggs(), mean_wait()
        ),
        F.sum(when(col("grouped_by") == "asset_id", col("readings"))),
    )
    per_asset, per_reason, per_city = (
        totals.filter(col("grouped_by") == key) for key in keys
    )
    return rows_read or 0, {
        ASSET_SCORES_TABLE: scores_from_totals(per_asset),
        TOP_DELAYS_TABLE: select_top_reasons(
            per_reason.filter(has_reason()).withColumnRenamed("readings", "count")
        ),
        ROUTE_RANKINGS_TABLE: rank_slowest_places(
            per_city.select("city", "avg_waiting_time")
        ),
    }
