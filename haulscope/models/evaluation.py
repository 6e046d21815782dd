"""Time-based train/test splitting and reporting of model evaluation metrics."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from haulscope.sources.tables import replace_table

log = logging.getLogger(__name__)

DEFAULT_SPLIT = datetime(2024, 2, 26, tzinfo=UTC)


def split_by_time(readings: DataFrame, split: datetime) -> tuple[DataFrame, DataFrame]:
    """Split readings into train (before ``split``) and test sets, dropping null event times."""
    event_time = col("event_time")
    return readings.filter(event_time < split), readings.filter(event_time >= split)


def report_quality(predictions: DataFrame, path: str, **metrics: Column) -> None:
    """Write and log the given metrics, computed over predictions with a non-null ``actual``."""
    labelled = predictions.filter(col("actual").isNotNull())
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    report = replace_table(labelled.agg(count("*").alias("rows"), *metric_cols), path)
    log.info("Quality on the later rows: %s", report.first().asDict())
