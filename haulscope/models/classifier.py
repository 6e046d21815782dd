"""Logistic regression on categorical features, fitted with MLlib and scored as column expressions.

Rows are pre-aggregated by label and feature combination. The solver iterates over this small
weighted dataset, so the history is scanned only once regardless of its size.

Only the weights are retained. Expressions built from them support codegen and streaming, whereas a
fitted MLlib model references its session and cannot always be serialized to executors.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    collect_set,
    count,
    expr,
    get,
    lit,
    struct,
)

from haulscope.session import materialize_with_metric

_SOLVER_PARAMS = {"family": "multinomial", "regParam": 1e-3, "maxIter": 30, "tol": 1e-4}


@dataclass(frozen=True)
class Classifier:
    """A fitted multinomial logistic regression model.

    ``weights[feature][class]`` holds one weight per value in ``categories[feature]``.
    """

    intercepts: list[float]
    categories: dict[str, list[int]]
    weights: dict[str, list[list[float]]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Mapping[str, Column], label: Column, classes: int
    ) -> Self:
        """Fit a ``label`` from 0 to ``classes`` - 1. Expects a few dozen categories per feature."""
        counts = df.groupBy(
            label.alias("label"),
            *(feature.alias(name) for name, feature in features.items()),
        ).agg(count("*").alias("weight"))
        # Add-one smoothing, so that classes missing from a short history are not ruled out.
        prior = df.sparkSession.range(classes, numPartitions=1).selectExpr(
            "id AS label", "1L AS weight"
        )
        smoothed, distinct_values = materialize_with_metric(
            counts.unionByName(prior, allowMissingColumns=True),
            struct(*(collect_set(name).alias(name) for name in features)),
        )
        categories = {name: sorted(distinct_values[name]) or [0] for name in features}

        one_hot = (
            f"double({name} <=> {value})"
            for name in features
            for value in categories[name]
        )
        feature_vector = array_to_vector(expr(f"array({', '.join(one_hot)})"))
        model = LogisticRegression(weightCol="weight", **_SOLVER_PARAMS).fit(
            smoothed.withColumn("features", feature_vector)
        )

        coefs = model.coefficientMatrix.toArray()
        weights = {}
        for name, values in categories.items():
            weights[name], coefs = (
                coefs[:, : len(values)].tolist(),
                coefs[:, len(values) :],
            )
        return cls(model.interceptVector.toArray().tolist(), categories, weights)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a classifier from the output of :meth:`to_json`."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialize the model parameters to JSON."""
        return json.dumps(asdict(self))

    def with_margins(self, df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
        """Add ``margins``, an array with the unnormalized log probability of each class.

        Categories not seen in training have zero weight.
        """
        category_indices = {
            f"_{name}_place": array_position(lit(values), features[name]).cast("int")
            for name, values in self.categories.items()
        }

        def compute_margin(class_index: int, intercept: float) -> Column:
            terms = (
                get(lit([0.0, *weights[class_index]]), f"_{name}_place")
                for name, weights in self.weights.items()
            )
            return sum(terms, lit(intercept))

        margins = array(*(compute_margin(*args) for args in enumerate(self.intercepts)))
        return df.withColumns(category_indices).select(
            *df.columns, margins.alias("margins")
        )
