"""Connected components, shortest paths and PageRank, as iterative joins and aggregations.

Edges have the columns ``source`` and ``target``. Each algorithm iterates until convergence and
checkpoints periodically to truncate lineage and limit recomputation after an executor failure.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
)

from haulscope.operators.skew import Lookup, salted_join, materialize_and_estimate_size
from haulscope.session import materialize_with_metric

_PATH_STEPS_PER_CHECKPOINT = 4
_RANK_STEPS_PER_CHECKPOINT = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node that is connected to a smaller one.

    Nodes may be of any orderable type. A component's ID is its minimum node, which has no output
    row. Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), so even a long chain needs only a logarithmic number of steps.
    The edges of a high-degree node stay distributed across tasks.
    """
    pairs = edges.filter(col("source") != col("target")).selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    while True:
        pairs, pair_count = materialize_with_metric(pairs.distinct(), count("*"))
        if not pair_count or _is_star_forest(pairs):
            return pairs.selectExpr("high AS node", "low AS component")

        min_neighbours = Lookup(
            _lowest_neighbours(pairs).withColumnRenamed("high", "low"), ["low"]
        )
        large_star = min_neighbours.attach(pairs).selectExpr(
            "high", "coalesce(lowest, low) AS low"
        )
        min_neighbours = Lookup(_lowest_neighbours(large_star), ["high"])
        pairs = min_neighbours.attach(large_star).selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum total ``cost`` from each ``origin`` to every reachable ``node``.

    ``legs`` is the minimum edge count among paths of that cost. Costs must be non-negative. Runs
    Bellman-Ford from all origins at once, extending only paths that improved in the last iteration.
    """
    hops = edges.select(
        "source", "target", col("cost").alias("added"), lit(1).alias("leg")
    )
    self_loops = _nodes(edges).selectExpr(
        "node AS source", "node AS target", "0D AS added", "0 AS leg"
    )
    edge_lookup = _EdgeLookup(hops.unionByName(self_loops))

    paths = origins.selectExpr(
        "origin", "origin AS node", "0D AS cost", "0 AS legs", "1 AS improved"
    )
    improved_count = 1
    while improved_count:
        for _ in range(_PATH_STEPS_PER_CHECKPOINT):
            candidate_path = (
                "struct(cost + added AS cost, legs + leg AS legs, leg AS improved)"
            )
            paths = (
                edge_lookup.leaving(paths.withColumnRenamed("node", "source"))
                .filter("improved >= leg")
                .groupBy("origin", col("target").alias("node"))
                .agg(F.min(expr(candidate_path)).alias("offer"))
                .select("origin", "node", "offer.*")
            )
        paths, improved_count = materialize_with_metric(paths, F.sum("improved"))
    return paths.drop("improved")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``node`` and its PageRank ``score``. Edges must have a positive ``weight``.

    Solves ``mass = 1 + damping * (incoming mass)`` and normalizes the scores to sum to 1, which is
    equivalent to redistributing the score of dangling nodes over all nodes. If the maximum residual
    is r, the relative error is at most r for every mass and about 2r for every score. So
    ``tolerance`` bounds the relative error of each individual score.
    """
    out_weights = Lookup(
        edges.groupBy("source").agg(F.sum("weight").alias("outflow")), ["source"]
    )
    transitions = out_weights.attach(edges, "inner").selectExpr(
        "source", "target", f"{damping}D * weight / outflow AS share"
    )
    # A self-loop with a null share retains each node and carries its previous mass forward.
    self_loops = _nodes(edges).selectExpr(
        "node AS source", "node AS target", "double(NULL) AS share"
    )
    edge_lookup = _EdgeLookup(transitions.unionByName(self_loops))

    nodes = edge_lookup.stored.filter("share IS NULL")
    masses = nodes.select("source", lit(1 / (1 - damping)).alias("mass"))
    residual = float("inf")
    while residual and residual > tolerance / (2 + tolerance):
        for _ in range(_RANK_STEPS_PER_CHECKPOINT):
            masses = (
                edge_lookup.leaving(masses)
                .groupBy(col("target").alias("source"))
                .agg(
                    expr("1 + coalesce(sum(mass * share), 0) AS mass"),
                    expr("sum(if(share IS NULL, mass, 0)) AS former_mass"),
                )
            )
        masses, residual = materialize_with_metric(
            masses, expr("max(abs(mass - former_mass))")
        )

    total = masses.agg(F.sum("mass")).scalar()
    return masses.select(
        col("source").alias("node"), (col("mass") / total).alias("score")
    )


class _EdgeLookup:
    """Edges materialized for repeated joins: broadcast if they fit, otherwise joined with salt."""

    def __init__(self, edges: DataFrame):
        self.stored, self._broadcasts = materialize_and_estimate_size(edges)

    def leaving(self, nodes: DataFrame) -> DataFrame:
        """Join ``nodes`` to their outgoing edges. Expects few ``nodes`` rows per ``source``."""
        if self._broadcasts == 1:
            return nodes.join(broadcast(self.stored), "source")
        return salted_join(
            self.stored, nodes, ["source"], identity=["source", "target"]
        )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("source", "target")).alias("node")).distinct()


def _lowest_neighbours(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = pairs.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter("is_high = 1 AND links > 1").isEmpty()
