"""The traffic alert rule, shared by the streaming job and the historical backfill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from haulscope.operators.timeline import Timeline

# Sentinel timestamp and sequence number that sort before every real record.
_MIN_TIMESTAMP_SQL = "timestamp'0001-01-01 00:00:00Z'"
_MIN_SEQUENCE = -(2**63)


def detect_state_changes(
    states: DataFrame, timeline: Timeline, previously_critical: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose ``critical`` flag differs from the asset's previous state.

    An asset starts as non-critical unless its ``asset_id`` is in ``previously_critical``. That
    initial state is prepended to the asset's timeline as a row, which avoids a skewed join.
    """
    df = states.withColumn("_carried", lit(False))
    if previously_critical is not None:
        time_col, sequence_col = timeline.order
        initial_states = previously_critical.select(
            "asset_id",
            expr(_MIN_TIMESTAMP_SQL).alias(time_col),
            lit(_MIN_SEQUENCE).alias(sequence_col),
            lit(True).alias("critical"),
            lit(True).alias("_carried"),
        )
        df = df.unionByName(initial_states, allowMissingColumns=True)
    state_changed = col("critical") != coalesce("previous_critical", lit(False))
    return (
        timeline.with_previous(df, "critical")
        .filter(state_changed & ~col("_carried"))
        .select(states.columns)
    )


def update_critical_assets(
    previously_critical: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the assets that are critical after applying ``changes``.

    An asset's changes alternate, so summing them as +1/-1 deltas gives its final state.
    """
    deltas = changes.select(
        "asset_id", when(col("critical"), 1).otherwise(-1).alias("step")
    )
    return (
        deltas.unionByName(previously_critical.select("asset_id", lit(1).alias("step")))
        .groupBy("asset_id")
        .agg(F.sum("step").alias("level"))
        .filter(col("level") > 0)
        .select("asset_id")
    )
