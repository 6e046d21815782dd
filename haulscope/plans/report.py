"""Batch report showing the top rows of each result table, as a DataFrame and as text."""

import logging
import re
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, lit, struct
from pyspark.sql.types import StructType

from haulscope.operators.ranking import top_n_per_group
from haulscope.plans.delays import REASON_COLUMN, TOP_DELAYS_TABLE, top_delay_reasons
from haulscope.plans.routes import ROUTE_RANKINGS_TABLE, route_ranking
from haulscope.plans.scores import ASSET_SCORES_TABLE, asset_scores
from haulscope.session import resolve_job_dir, run_concurrently
from haulscope.sources.files import FileSystemClient
from haulscope.sources.tables import create_empty_df

log = logging.getLogger(__name__)

ROWS_SHOWN = 10
REPORT_FILE = "batch_report.txt"
MISSING_TABLE_MESSAGE = "Error: Data at {path} not found."

_COMMON_COLUMNS = {
    "label": "string",
    "average": "double",
    "total": "bigint",
    "rank": "int",
}

# Spark error classes that indicate bad table files. Any other error is a job failure.
_READ_ERROR_PATTERN = re.compile(
    "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|UNABLE_TO_INFER|UNRESOLVED_COLUMN"
)


@dataclass(frozen=True)
class Section:
    """Report settings for one result table: title, sort order and mapping to the common schema."""

    table: str
    title: str
    order: tuple[str, ...]
    sources: dict[str, str]

    def in_common_form(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Project the table onto the schema shared by all three sections."""
        columns = (
            expr(self.sources.get(name, "NULL")).cast(data_type).alias(name)
            for name, data_type in _COMMON_COLUMNS.items()
        )
        return df.select(lit(self.table).alias("result"), *extra_columns, *columns)


SECTIONS = (
    Section(
        ASSET_SCORES_TABLE,
        "Utilization and delays per asset",
        order=("asset_id",),
        sources={
            "label": "asset_id",
            "average": "avg_utilization_score",
            "total": "total_delay_count",
        },
    ),
    Section(
        TOP_DELAYS_TABLE,
        "Most frequent reasons for delays",
        order=("-count", REASON_COLUMN),
        sources={"label": REASON_COLUMN, "total": "count"},
    ),
    Section(
        ROUTE_RANKINGS_TABLE,
        "Places with the longest waiting times",
        order=("rank", "city"),
        sources={"label": "city", "average": "avg_waiting_time", "rank": "rank"},
    ),
)


@dataclass(frozen=True)
class TableCheckResult:
    """Result of validating one table. ``state`` is "ok", "missing", "empty" or "unreadable"."""

    state: str
    text: str
    stored_rows: int | None = None
    shown_rows: int = 0
    shown: DataFrame | None = None


@dataclass(frozen=True)
class Report:
    """The reported rows in the common schema, the rendered text, and each table's check result."""

    rows: DataFrame
    text: str
    findings: dict[str, TableCheckResult]

    def audit(self) -> DataFrame:
        """Return each ``result`` table's ``state`` and its stored and displayed row counts."""
        schema = "struct<result: string, state: string, stored_rows: bigint, shown_rows: int>"
        structs = (
            struct(*map(lit, (table, r.state, r.stored_rows, r.shown_rows))).cast(
                schema
            )
            for table, r in self.findings.items()
        )
        return self.rows.sparkSession.range(1, numPartitions=1).select(
            inline(array(*structs))
        )


def run_report(spark: SparkSession, results_dir: str) -> Report:
    """Validate each table in ``results_dir`` and write a report there with its first ten rows.

    Missing, empty or unreadable tables are flagged, and the remaining tables are still reported.
    """
    checks = (
        partial(_check_table, spark, section, results_dir) for section in SECTIONS
    )
    results = run_concurrently(spark, *checks)
    text = "\n".join(
        f"{section.title}\n{'-' * len(section.title)}\n{result.text}\n"
        for section, result in zip(SECTIONS, results, strict=True)
    )
    FileSystemClient(spark).write_text(f"{results_dir}/{REPORT_FILE}", text)

    common_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _COMMON_COLUMNS.items()
    )
    empty_df = create_empty_df(
        spark, StructType.fromDDL(f"result string, position int, {common_ddl}")
    )
    report_df = reduce(
        DataFrame.union, (r.shown for r in results if r.shown is not None), empty_df
    )
    return Report(
        report_df, text, {s.table: r for s, r in zip(SECTIONS, results, strict=True)}
    )


def batch_report_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three result tables from the history and report the first ten rows of each."""
    job_dir = resolve_job_dir(spark, out_dir)
    run_concurrently(
        spark,
        lambda: asset_scores(spark, data_dir, job_dir),
        lambda: top_delay_reasons(spark, data_dir, job_dir),
        lambda: route_ranking(spark, data_dir, job_dir),
    )
    return run_report(spark, job_dir).rows


def _check_table(
    spark: SparkSession, section: Section, results_dir: str
) -> TableCheckResult:
    fs = FileSystemClient(spark)
    path = f"{results_dir}/{section.table}"
    error_message = MISSING_TABLE_MESSAGE.format(path=path)
    if not fs.exists(path):
        return TableCheckResult("missing", error_message)
    if all(name.startswith(("_", ".")) for name in fs.names_in(path)):
        return TableCheckResult("empty", error_message)
    try:
        df = spark.read.option("ignoreCorruptFiles", False).parquet(path)
        # Hash every column to force a full scan; a count alone only reads the Parquet footers.
        row_count, _ = df.agg(count("*"), F.max(F.hash(*df.columns))).first()
        preview = top_n_per_group(
            df, [expr(sort_expr) for sort_expr in section.order], ROWS_SHOWN
        )
        rows = sorted(preview.collect(), key=lambda row: row.position)
    except (PySparkException, Py4JJavaError) as error:
        if not (error_match := _READ_ERROR_PATTERN.search(str(error))):
            raise
        log.warning("%s cannot be read: %s", path, error_match[0])
        return TableCheckResult("unreadable", error_message)
    text = _format_table(df.columns, rows)
    return TableCheckResult(
        "ok", text, row_count, len(rows), section.in_common_form(preview, "position")
    )


def _format_table(columns: list[str], rows: list[Row]) -> str:
    """Format rows as an aligned text table without truncating values."""
    lines = [columns]
    lines += [
        ["null" if row[name] is None else str(row[name]) for name in columns]
        for row in rows
    ]
    widths = [max(map(len, cells)) for cells in zip(*lines, strict=True)]
    return "\n".join(
        " | ".join(map(str.ljust, cells, widths)).rstrip() for cells in lines
    )
