"""Average waiting time per five-minute window, shared by the streaming jobs and the backfill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_millis, window

from haulscope.functions.clock import MINUTE
from haulscope.functions.numbers import safe_divide, round_half_even
from haulscope.functions.rules import WINDOW_REPORT_LINE
from haulscope.functions.text import format_template, format_average

WINDOW_SECONDS = 5 * MINUTE
WAIT_REPORT_SCHEMA = "asset_id string, window_end_ms bigint, avg_wait double, n bigint"


def aggregate_wait_totals(
    df: DataFrame, time_col: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count and sum ``waiting_time`` per asset and tumbling window over ``time_col``."""
    return df.groupBy("asset_id", window(time_col, f"{window_seconds} seconds")).agg(
        count("waiting_time").alias("n"), F.sum("waiting_time").alias("total_wait")
    )


def build_wait_reports(totals: DataFrame) -> DataFrame:
    """Build a report for each :func:`aggregate_wait_totals` window with a non-null waiting time."""
    return totals.filter(col("n") > 0).select(
        "asset_id",
        unix_millis("window.end").alias("window_end_ms"),
        round_half_even(safe_divide("total_wait", "n")).alias("avg_wait"),
        "n",
    )


def report_line() -> Column:
    """Format a :func:`build_wait_reports` row as text."""
    average = format_average(col("avg_wait"))
    return format_template(
        WINDOW_REPORT_LINE, col("asset_id"), average, col("window_end_ms")
    )
