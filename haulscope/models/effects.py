"""Additive regression with one regularized effect per group, such as per place and per asset.

The number of effects grows with the fleet, so they are kept in distributed tables rather than a
coefficient vector. Each factor is fitted with one aggregation over the previous factors' residuals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from haulscope.functions.numbers import safe_divide
from haulscope.operators.skew import Lookup
from haulscope.session import materialize_with_metric


@dataclass(frozen=True)
class Factor:
    """Grouping columns and shrinkage. A group of ``prior_rows`` rows has its effect halved."""

    columns: tuple[str, ...]
    prior_rows: float


@dataclass(frozen=True)
class GroupEffects:
    """The global mean of a target and one lookup table of group effects per factor."""

    mean: float
    effects: tuple[Lookup, ...] = ()

    @classmethod
    def fit(cls, df: DataFrame, target: str, factors: Sequence[Factor]) -> Self:
        """Fit each factor's effects in the given order. ``target`` must not contain nulls."""
        columns = dict.fromkeys(name for factor in factors for name in factor.columns)
        groups, mean = materialize_with_metric(
            df.groupBy(*columns).agg(
                F.sum(target).alias("total"), count("*").alias("rows")
            ),
            safe_divide(F.sum("total"), F.sum("rows")),
        )
        model = cls(mean or 0.0)
        for factor in factors:
            residual_sum = F.sum(col("total") - col("rows") * col("estimate"))
            effect = residual_sum / (F.sum("rows") + factor.prior_rows)
            table = (
                model.estimate(groups)
                .groupBy(*factor.columns)
                .agg(effect.alias("_effect"))
            )
            model = cls(model.mean, (*model.effects, Lookup(table, factor.columns)))
        return model

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add an ``estimate`` column. Unseen groups and null keys contribute zero effect."""
        scored_df = df.withColumn("estimate", lit(self.mean))
        for lookup in self.effects:
            new_estimate = col("estimate") + zeroifnull("_effect")
            scored_df = lookup.attach(scored_df).select(
                *df.columns, new_estimate.alias("estimate")
            )
        return scored_df
