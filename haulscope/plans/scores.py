"""Utilization and delay metrics per asset: overall, weekly and daily."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from haulscope.functions.clock import start_of_day, utc_day, utc_week_start
from haulscope.functions.numbers import finite_or_null, safe_divide, round_half_up
from haulscope.functions.rules import is_delayed
from haulscope.plans.readings import load_history, filter_with_asset_and_time
from haulscope.session import cached, resolve_job_dir, materialize
from haulscope.sources.batches import BatchTable
from haulscope.sources.snapshots import SnapshotTable
from haulscope.sources.tables import replace_table

ASSET_SCORES_TABLE = "asset_scores"
TREND_WINDOW_DAYS = 7

# Scores are stored as additive sums and counts. Only the final result is rounded.
TOTALS_COLUMNS = ("readings", "delays", "utilization_sum", "utilization_count")
TOTALS_SCHEMA = (
    "readings bigint, delays bigint, utilization_sum double, utilization_count bigint"
)

# NaN and infinities cannot be retracted from a sum, so incremental totals count them separately.
_NON_FINITE_VALUES = {
    "nans": float("nan"),
    "highs": float("inf"),
    "lows": float("-inf"),
}
_INCREMENTAL_TOTALS_COLUMNS = (*TOTALS_COLUMNS, *_NON_FINITE_VALUES)
_INCREMENTAL_TOTALS_SCHEMA = (
    f"asset_id string, {TOTALS_SCHEMA}, nans bigint, highs bigint, lows bigint"
)


def usage_totals_aggs(utilization: Column | str = "asset_utilization") -> list[Column]:
    """Return the aggregates that compute ``TOTALS_COLUMNS`` from readings."""
    return [
        F.count("*").alias("readings"),
        count_if(is_delayed()).alias("delays"),
        F.sum(utilization).alias("utilization_sum"),
        F.count(utilization).alias("utilization_count"),
    ]


def merge_totals_aggs() -> list[Column]:
    """Return the aggregates that merge partial totals in ``TOTALS_COLUMNS``."""
    return [F.sum(name).alias(name) for name in TOTALS_COLUMNS]


def score_columns() -> list[Column]:
    """Return the score and delay count output columns, derived from ``TOTALS_COLUMNS``."""
    return [
        round_half_up(safe_divide("utilization_sum", "utilization_count")).alias(
            "avg_utilization_score"
        ),
        col("delays").alias("total_delay_count"),
    ]


def scores_from_totals(totals: DataFrame) -> DataFrame:
    """Build the score table, sorted by asset, from one row of ``TOTALS_COLUMNS`` per asset."""
    return totals.select("asset_id", *score_columns()).orderBy("asset_id")


def score_assets(readings: DataFrame) -> DataFrame:
    """Compute each asset's mean utilization, rounded to two decimal places, and delay count."""
    return scores_from_totals(readings.groupBy("asset_id").agg(*usage_totals_aggs()))


class WeeklyScores:
    """Persisted asset totals, updated in whole weeks. Merges are idempotent, in any week order.

    A ledger records each merge's deltas per week and asset, so reloading a week with late-arriving
    rows or corrections applies only the difference to the totals.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._totals = SnapshotTable(
            spark, f"{base_dir}/totals", _INCREMENTAL_TOTALS_SCHEMA
        )
        weekly_schema = f"week_start date, {_INCREMENTAL_TOTALS_SCHEMA}"
        self._ledger = BatchTable(spark, f"{base_dir}/ledger", weekly_schema)

    def merge(self, readings: DataFrame) -> None:
        """Replace the weeks present in ``readings``. Rows without a timestamp count as one week."""
        utilization = col("asset_utilization")
        new_totals = materialize(
            readings.groupBy(
                utc_week_start("event_time").alias("week_start"), "asset_id"
            ).agg(
                *usage_totals_aggs(finite_or_null(utilization)),
                *(
                    count_if(utilization == value).alias(name)
                    for name, value in _NON_FINITE_VALUES.items()
                ),
            )
        )
        week = col("week_start")
        epoch_days = [
            day for (day,) in new_totals.select(unix_date(week)).distinct().collect()
        ]
        week_starts = (
            date_from_unix_date(lit(day)) for day in epoch_days if day is not None
        )
        is_replaced = week.isin(*week_starts) | (
            week.isNull() & lit(None in epoch_days)
        )

        version = self._next_version()
        retractions = self._ledger.read(before=version).filter(is_replaced)
        retractions = retractions.withColumns(
            {name: -col(name) for name in _INCREMENTAL_TOTALS_COLUMNS}
        )
        with cached(
            _sum_totals(new_totals.unionByName(retractions), "week_start", "asset_id")
        ) as deltas:
            self._ledger.write(deltas, version)
            combined = deltas.drop("week_start").unionByName(self._totals.read())
            self._totals.write(
                _sum_totals(combined, "asset_id").filter("readings > 0"), version
            )

    def current(self) -> DataFrame:
        """Return the scores across all merged weeks."""
        return scores_from_totals(_restore_non_finite(self._totals.read()))

    def after_each_week(self) -> DataFrame:
        """Return cumulative scores as of each week, for the assets with readings in that week."""
        weekly_totals = _sum_totals(
            self._ledger.read(before=self._next_version()), "week_start", "asset_id"
        )
        # Window partitions stay small: one row per asset and week, regardless of reading count.
        cumulative_window = Window.partitionBy("asset_id").orderBy("week_start")
        running_totals = weekly_totals.filter("readings > 0").withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in _INCREMENTAL_TOTALS_COLUMNS
            }
        )
        output_columns = ("week_start", "asset_id", "readings")
        return _restore_non_finite(running_totals).select(
            *output_columns, *score_columns()
        )

    def _next_version(self) -> int:
        return (self._totals.version() or 0) + 1


def filter_by_week_range(
    readings: DataFrame, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter to whole UTC weeks, from the week of ``since`` through the week of ``until``.

    Null timestamps are treated as earliest, so those rows are kept only when ``since`` is None.
    """

    def week_start(timestamp: datetime, week_offset: int) -> Column:
        day = timestamp.astimezone(UTC).date()
        return start_of_day(day + timedelta(weeks=week_offset, days=-day.weekday()))

    event_time = col("event_time")
    if since:
        readings = readings.filter(event_time >= week_start(since, 0))
    if until:
        readings = readings.filter(
            event_time.isNull() | (event_time < week_start(until, 1))
        )
    return readings


def compute_daily_trend(readings: DataFrame) -> DataFrame:
    """Compute utilization and delays per asset and UTC day, with rolling seven-day metrics."""
    daily_totals = (
        filter_with_asset_and_time(readings)
        .groupBy("asset_id", utc_day("event_time").alias("day"))
        .agg(*usage_totals_aggs(finite_or_null("asset_utilization")))
    )
    # Window partitions stay small: one row per asset and day, regardless of reading count.
    rolling_window = (
        Window.partitionBy("asset_id")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - TREND_WINDOW_DAYS, 0)
    )
    totals_7d = {name: F.sum(name).over(rolling_window) for name in TOTALS_COLUMNS}
    return daily_totals.select(
        "asset_id",
        "day",
        "readings",
        "delays",
        safe_divide("utilization_sum", "utilization_count").alias("avg_utilization"),
        safe_divide(totals_7d["utilization_sum"], totals_7d["utilization_count"]).alias(
            "avg_utilization_7d"
        ),
        safe_divide(totals_7d["delays"], totals_7d["readings"]).alias("delay_rate_7d"),
    )


def asset_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each asset by its mean utilization, count its delays, and store the result."""
    scores = score_assets(load_history(spark, data_dir))
    return replace_table(
        scores, f"{resolve_job_dir(spark, out_dir)}/{ASSET_SCORES_TABLE}"
    )


def asset_scores_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Merge weeks of history into the stored scores and return cumulative scores by week.

    Reads only the weeks from ``since`` to ``until`` (all by default). Each replaces that week's
    totals in ``out_dir``, so a partial week can be loaded and then reloaded once it is complete.
    """
    scores = WeeklyScores(spark, resolve_job_dir(spark, out_dir))
    scores.merge(filter_by_week_range(load_history(spark, data_dir), since, until))
    return scores.after_each_week()


def asset_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily and rolling seven-day utilization and delay metrics."""
    return compute_daily_trend(load_history(spark, data_dir))


def _sum_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _INCREMENTAL_TOTALS_COLUMNS)
    )


def _restore_non_finite(totals: DataFrame) -> DataFrame:
    """Add the separately counted NaN and infinite values back into ``TOTALS_COLUMNS``."""
    total = col("utilization_sum")
    count = col("utilization_count")
    for name, value in _NON_FINITE_VALUES.items():
        total = zeroifnull(total) + when(col(name) > 0, value).otherwise(0.0)
        count += col(name)
    return totals.withColumns({"utilization_sum": total, "utilization_count": count})
