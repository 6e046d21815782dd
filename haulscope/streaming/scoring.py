"""Score streaming records for waiting time anomalies and delay risk based on historical data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp

from haulscope.functions.numbers import finite_or_null, safe_divide
from haulscope.models.classifier import Classifier
from haulscope.models.delay import (
    DELAY_INPUT_COLUMNS,
    train_delay_classifier,
    score_delays,
)
from haulscope.operators.skew import Lookup
from haulscope.plans.readings import load_history
from haulscope.streaming.job import CATCH_UP_FEED, INITIAL_VERSION, Feed, StreamJob

MIN_BASELINE_WAITS = 20
ANOMALY_Z_SCORE = 3

DEFAULT_TRAIN_BEFORE = datetime(2024, 3, 3, tzinfo=UTC)

_BASELINE_KEYS = ["asset_id", "traffic_status"]
_BASELINE_KEY_SCHEMA = "asset_id string, traffic_status string"
_BASELINE_SCHEMA = "baseline_mean double, baseline_sd double"
_ANOMALY_SCHEMA = (
    f"msg_offset bigint, {_BASELINE_KEY_SCHEMA}, waiting_time double, "
    f"{_BASELINE_SCHEMA}, z_score double"
)


def compute_wait_baselines(readings: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of waiting time per asset and traffic status.

    Groups with too few samples or zero variance are excluded.
    """
    waiting_time = col("waiting_time")
    is_valid_baseline = (count(waiting_time) >= MIN_BASELINE_WAITS) & (
        F.min(waiting_time) < F.max(waiting_time)
    )
    return (
        readings.dropna(subset=_BASELINE_KEYS)
        .groupBy(_BASELINE_KEYS)
        .agg(
            avg(waiting_time).alias("baseline_mean"),
            stddev_samp(waiting_time).alias("baseline_sd"),
            is_valid_baseline.alias("is_telling"),
        )
        .filter("is_telling")
        .drop("is_telling")
    )


def find_wait_anomalies(records: DataFrame, baselines: Lookup) -> DataFrame:
    """Return records whose waiting time is over three standard deviations above the baseline."""
    z_score = safe_divide(
        finite_or_null("waiting_time") - col("baseline_mean"), "baseline_sd"
    )
    return (
        baselines.attach(records, "inner")
        .select(
            "msg_offset",
            *_BASELINE_KEYS,
            "waiting_time",
            "baseline_mean",
            "baseline_sd",
        )
        .withColumn("z_score", z_score)
        .filter(col("z_score") > ANOMALY_Z_SCORE)
    )


def wait_anomaly_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Flag live waiting times far above the historical baseline per asset and traffic status."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        baseline_table = job.snapshot(
            "baselines", f"{_BASELINE_KEY_SCHEMA}, {_BASELINE_SCHEMA}"
        )
        if baseline_table.version() is None:
            baseline_table.write(
                compute_wait_baselines(load_history(spark, data_dir)), INITIAL_VERSION
            )
        baselines = Lookup(baseline_table.read(), _BASELINE_KEYS)
        anomalies = job.table("anomalies", _ANOMALY_SCHEMA)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            anomalies.write(find_wait_anomalies(batch_df, baselines), batch_id)

        job.each_batch(
            job.records("traffic_status", "waiting_time"), "anomalies", process_batch
        )
    return anomalies.read()


def delay_risk_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
) -> DataFrame:
    """Score every live record with a delay model that is trained and persisted on the first run."""
    history = load_history(spark, data_dir).filter(col("event_time") < train_before)
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        model_json = job.from_first_start(
            "delay_model.json", lambda: train_delay_classifier(history).to_json()
        )
        records = job.records(*DELAY_INPUT_COLUMNS)
        scores = score_delays(
            records, Classifier.from_json(model_json), "msg_offset", "asset_id"
        )
        read_scores = job.append(scores, "delay_risks")
    return read_scores()
