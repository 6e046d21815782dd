"""Classifiers that predict a reading's delay probability and delay reason."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    element_at,
    exp,
    get,
    lit,
    when,
)

from haulscope.functions.rules import STATUS_COLUMNS, has_reason, is_delayed
from haulscope.models import features
from haulscope.models.classifier import Classifier
from haulscope.models.evaluation import DEFAULT_SPLIT, report_quality, split_by_time
from haulscope.plans.delays import REASON_COLUMN
from haulscope.plans.readings import load_history
from haulscope.session import resolve_job_dir
from haulscope.sources.tables import replace_table

# Input columns required by score_delays().
DELAY_INPUT_COLUMNS = (
    *STATUS_COLUMNS,
    "waiting_time",
    "asset_utilization",
    "logistics_delay",
)

# Minimum share of training rows for a reason to be predicted. This caps the class count at 100.
MIN_REASON_SHARE = 0.01


def delay_label() -> Column:
    """Return the delay flag if it is 0 or 1, otherwise null."""
    return when(col("logistics_delay").isin(0, 1), col("logistics_delay"))


def train_delay_classifier(readings: DataFrame) -> Classifier:
    """Train a binary delay classifier on traffic, shipment status, waiting time and utilization."""
    labelled = readings.filter(delay_label().isNotNull())
    return Classifier.fit(labelled, _delay_features(), delay_label(), classes=2)


def score_delays(
    readings: DataFrame, model: Classifier, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols``, ``actual`` and ``delay_probability`` for a batch or stream."""
    log_odds = get("margins", 1) - get("margins", 0)
    return model.with_margins(readings, _delay_features()).select(
        *passthrough_cols,
        delay_label().alias("actual"),
        (1 / (1 + exp(-log_odds))).alias("delay_probability"),
    )


def predict_delay_reasons(
    readings: DataFrame, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Predict the most likely of the frequent reasons for each delay outside the training set."""
    delays = readings.filter(is_delayed())
    is_training = (has_reason() & (col("event_time") < split)).eqNullSafe(True)
    train_df = delays.filter(is_training)
    inference_df = delays.filter(~is_training)

    frequent_reasons = (
        train_df.groupBy(REASON_COLUMN)
        .count()
        .filter(col("count") / train_df.agg(count("*")).scalar() >= MIN_REASON_SHARE)
    )
    reasons = sorted(row[REASON_COLUMN] for row in frequent_reasons.collect())
    if len(reasons) < 2:
        prediction = lit(reasons[0] if reasons else None).cast("string")
    else:
        label = array_position(lit(reasons), col(REASON_COLUMN)) - 1
        model = Classifier.fit(
            train_df.filter(label >= 0), _reason_features(), label, len(reasons)
        )
        inference_df = model.with_margins(inference_df, _reason_features())
        argmax_position = array_position("margins", array_max("margins"))
        prediction = element_at(lit(reasons), argmax_position.cast("int"))
    return inference_df.select(
        "reading_id",
        when(has_reason(), col(REASON_COLUMN)).alias("known_reason"),
        prediction.alias("predicted_reason"),
    )


def delay_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Train the delay classifier, score the test set and report evaluation metrics."""
    job_dir = resolve_job_dir(spark, out_dir)
    train_df, test_df = split_by_time(load_history(spark, data_dir), split)
    predictions = replace_table(
        score_delays(test_df, train_delay_classifier(train_df), "reading_id"),
        f"{job_dir}/delay_predictions",
    )
    baseline_rate = train_df.agg(avg(delay_label())).scalar()
    report_quality(
        predictions.withColumn("usual_rate", baseline_rate),
        f"{job_dir}/delay_prediction_quality",
        mean_squared_error=avg((col("delay_probability") - col("actual")) ** 2),
        baseline_mean_squared_error=avg((col("usual_rate") - col("actual")) ** 2),
    )
    return predictions


def delay_reason_inference(
    spark: SparkSession, data_dir: str, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Infer the most likely reason for delays that were reported without one."""
    return predict_delay_reasons(load_history(spark, data_dir), split)


def _delay_features() -> dict[str, Column]:
    return {
        "situation": features.combined_status(),
        "wait": features.wait_band(),
        "utilization": features.utilization_band(),
    }


def _reason_features() -> dict[str, Column]:
    return {"situation": features.combined_status(), "wait": features.wait_band()}
