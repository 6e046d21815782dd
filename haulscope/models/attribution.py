"""Decompose waiting time into place, asset and traffic effects.

Waiting time is modelled as the global mean plus one effect per factor, fitted by ridge regression.
Readings are pre-aggregated per combination of levels. The normal equations are then solved with
the preconditioned conjugate gradient method of Chronopoulos and Gear (1989), which takes one pass
over the aggregates per iteration. All vectors stay distributed, with one row per level; only their
dot products are collected to the driver.
"""

from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, struct, var_pop

from haulscope.operators.gazetteer import Gazetteer
from haulscope.operators.skew import salted_join, materialize_and_estimate_size
from haulscope.plans.readings import load_gazetteer, load_history
from haulscope.session import materialize, materialize_with_metric

# Maps each factor to the column that holds its levels.
FACTORS = {"place": "place_id", "asset": "asset_id", "traffic": "traffic_status"}

# Ridge penalty: shrinks each effect as if its level had this many extra zero-effect readings.
PENALTY = 10.0

_LEVEL_KEY = ["factor", "level"]
_SOLVER_STATE_COLUMNS = (
    "readings",
    "avg_waiting_time",
    "effect",
    "residual",
    "direction",
    "response",
)


def attribute_waits(
    readings: DataFrame, gazetteer: Gazetteer, tolerance: float = 1e-3
) -> DataFrame:
    """Return the reading count, mean wait and fitted ``effect`` per ``factor`` and ``level``.

    Each effect is within ``tolerance`` waiting-time standard deviations of the exact solution.
    """
    wait = col("waiting_time").cast("double")
    valid_readings = readings.dropna(
        subset=["asset_id", "traffic_status", "waiting_time"]
    )
    groups = materialize(
        gazetteer.nearest(valid_readings)
        .filter(col("place_id").isNotNull())
        .groupBy(
            *(
                col(column).cast("string").alias(name)
                for name, column in FACTORS.items()
            )
        )
        .agg(
            count("*").alias("n"),
            F.sum(wait).alias("total"),
            var_pop(wait).alias("variance"),
        )
    )
    mean = groups.selectExpr("sum(total) / sum(n)").first()[0] or 0.0
    sum_of_squares = col("n") * (
        col("variance") + (col("total") / col("n") - mean) ** 2
    )
    variance = groups.agg(F.sum(sum_of_squares) / F.sum("n")).first()[0] or 0.0

    levels = (
        groups.unpivot(["n", "total"], list(FACTORS), *_LEVEL_KEY)
        .groupBy(_LEVEL_KEY)
        .agg(
            F.sum("n").alias("readings"),
            expr("sum(total) / sum(n) AS avg_waiting_time"),
        )
        .withColumn("residual", (col("avg_waiting_time") - mean) * col("readings"))
    )
    # Every eigenvalue of the system is at least PENALTY, so the residual norm bounds the error.
    solution = _solve(groups, levels, PENALTY * tolerance * sqrt(variance))
    return solution.select(*_LEVEL_KEY, "readings", "avg_waiting_time", "effect")


def wait_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit place, asset and traffic effects on waiting time, each controlling for the others."""
    return attribute_waits(
        load_history(spark, data_dir), load_gazetteer(spark, data_dir)
    )


def _solve(groups: DataFrame, levels: DataFrame, max_residual_norm: float) -> DataFrame:
    initial_state = dict.fromkeys(("effect", "direction", "response"), lit(0.0))
    levels, num_broadcasts = materialize_and_estimate_size(
        levels.withColumns(initial_state)
    )
    residual = col("residual")
    precond_residual = residual / (col("readings") + PENALTY)
    dot_products = struct(
        F.sum(residual**2),
        F.sum(residual * precond_residual),
        F.sum(col("push") * precond_residual),
    )

    prev_rho = prev_alpha = None
    while True:
        fitted_deltas = _compute_fitted_deltas(
            groups,
            levels.select(*_LEVEL_KEY, precond_residual.alias("nudge")),
            num_broadcasts == 1,
        )
        levels, (residual_norm_sq, rho, curvature) = materialize_with_metric(
            levels.withColumn("push", precond_residual * PENALTY)
            .unionByName(fitted_deltas, allowMissingColumns=True)
            .groupBy(_LEVEL_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in (*_SOLVER_STATE_COLUMNS, "push"))
            ),
            dot_products,
        )
        if sqrt(residual_norm_sq or 0.0) <= max_residual_norm:
            return levels
        beta = rho / prev_rho if prev_rho else 0.0
        alpha = rho / (curvature - (beta * rho / prev_alpha if prev_alpha else 0.0))
        direction = precond_residual + beta * col("direction")
        direction_matvec = col("push") + beta * col("response")
        levels = levels.withColumns(
            {
                "direction": direction,
                "response": direction_matvec,
                "effect": col("effect") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        )
        prev_rho, prev_alpha = rho, alpha


def _compute_fitted_deltas(
    groups: DataFrame, effect_deltas: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Return the change in each group's fitted total, with one row for each of its three levels."""
    for factor in FACTORS:
        deltas = effect_deltas.filter(col("factor") == factor)
        deltas = deltas.select(
            col("level").alias(factor), col("nudge").alias(f"{factor}_nudge")
        )
        if can_broadcast:
            groups = groups.join(broadcast(deltas), factor)
        else:
            groups = materialize(
                salted_join(groups, deltas, [factor], identity=list(FACTORS))
            )
    fitted_delta = col("n") * sum(col(f"{factor}_nudge") for factor in FACTORS)
    return groups.withColumn("push", fitted_delta).unpivot(
        ["push"], list(FACTORS), *_LEVEL_KEY
    )
