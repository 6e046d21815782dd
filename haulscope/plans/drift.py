"""Daily data drift between the live feed and the history that models were trained on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    when,
    zeroifnull,
)

from haulscope.functions.clock import utc_day
from haulscope.functions.numbers import finite_or_null
from haulscope.operators.timeline import Timeline
from haulscope.plans.readings import load_history
from haulscope.session import materialize
from haulscope.sources.tables import load
from haulscope.sources.topic import decode_records

NUMERIC_FIELDS = ("waiting_time", "asset_utilization")
CATEGORICAL_FIELDS = ("shipment_status", "traffic_status", "logistics_delay")

# Additive smoothing for every bin of both distributions. Keeps PSI finite if a bin is empty in one.
_PSEUDO_COUNT = 0.5


def compute_decile_boundaries(history: DataFrame) -> dict[str, list[float]]:
    """Return the distinct exact deciles of each numeric field's finite values."""
    numeric_df = history.select(
        *(finite_or_null(name).cast("double").alias(name) for name in NUMERIC_FIELDS)
    )
    histogram = materialize(
        numeric_df.unpivot([], NUMERIC_FIELDS, "field", "value")
        .dropna()
        .groupBy("field", "value")
        .count()
    )
    field_counts = histogram.groupBy("field").agg(F.sum("count").alias("n"))
    decile_candidates = (
        when(expr(f"through * 10 >= n * {k}"), col("value")) for k in range(1, 10)
    )
    deciles = (
        Timeline(key=("field",), order=("value",))
        .with_running(histogram, sums={"through": col("count")})
        .join(broadcast(field_counts), "field")
        .groupBy("field")
        .agg(array_distinct(array(*map(F.min, decile_candidates))))
    )
    return dict.fromkeys(NUMERIC_FIELDS, []) | dict(deciles.collect())


def measure_drift(history: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the population stability index ``psi`` per UTC arrival day and field.

    PSI is a sum over bins. It is first computed for a day with no records and then adjusted for
    the bins present on each day, which avoids a cross join of days and bins.
    """
    boundaries = compute_decile_boundaries(history)
    history_counts = materialize(_count_by_bin(history, boundaries, "past"))
    live_counts = _count_by_bin(
        records.withColumn("day", utc_day("arrived_at")), boundaries, "live", "day"
    )

    def compute_psi_terms(live_count: Column) -> tuple[Column, Column]:
        actual = live_count + _PSEUDO_COUNT
        expected = zeroifnull("past") + _PSEUDO_COUNT
        return actual * log(actual / expected), expected * log(actual / expected)

    (live_term, past_term), (live_base, past_base) = compute_psi_terms(
        col("live")
    ), compute_psi_terms(lit(0))
    empty_day_totals = history_counts.groupBy("field").agg(
        count("*").alias("past_bins"),
        F.sum("past").alias("past_records"),
        F.sum(live_base).alias("live_base"),
        F.sum(past_base).alias("past_base"),
    )
    daily_adjustments = (
        live_counts.join(history_counts, ["field", "bin"], "left")
        .groupBy("day", "field")
        .agg(
            F.sum("live").alias("records"),
            count_if(col("past").isNull()).alias("new_bins"),
            F.sum(live_term - live_base).alias("live_change"),
            F.sum(past_term - past_base).alias("past_change"),
        )
    )
    num_bins = col("new_bins") + zeroifnull("past_bins")

    def mean_log_ratio(prefix: str, total_col: str) -> Column:
        weighted_sum = zeroifnull(f"{prefix}_base") + col(f"{prefix}_change")
        return weighted_sum / (zeroifnull(total_col) + num_bins * _PSEUDO_COUNT)

    psi = mean_log_ratio("live", "records") - mean_log_ratio("past", "past_records")
    return daily_adjustments.join(broadcast(empty_day_totals), "field", "left").select(
        "day", "field", "records", num_bins.cast("int").alias("bins"), psi.alias("psi")
    )


def live_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's live distributions with the history to detect when models are stale."""
    records = decode_records(
        load(spark, data_dir, "telemetry_topic"), *NUMERIC_FIELDS, *CATEGORICAL_FIELDS
    )
    return measure_drift(load_history(spark, data_dir), records)


def _count_by_bin(
    df: DataFrame, boundaries: dict[str, list[float]], count_col: str, *keys: str
) -> DataFrame:
    """Count rows per field and bin. Null, empty and non-finite values share the empty-string bin."""

    def assign_bin(field: str) -> Column:
        value = col(field)
        if field in boundaries:
            bin_index = sum(
                ((value > boundary).cast("int") for boundary in boundaries[field]),
                lit(0),
            )
            value = when(finite_or_null(value).isNotNull(), bin_index)
        return coalesce(value.cast("string"), lit("")).alias(field)

    fields = [*NUMERIC_FIELDS, *CATEGORICAL_FIELDS]
    binned_df = df.select(*keys, *map(assign_bin, fields)).unpivot(
        list(keys), fields, "field", "bin"
    )
    return binned_df.groupBy(*keys, "field", "bin").agg(count("*").alias(count_col))
