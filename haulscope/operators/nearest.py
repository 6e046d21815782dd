"""Exact nearest-neighbour search over places, using equi-joins on cube grids.

A place is a candidate in every cube within the search radius of it. Dense cubes are subdivided, and
each child keeps only the places that could be nearest to a point inside it. Each position is thus
compared with only a few candidates, regardless of gazetteer density or search radius.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    nvl2,
    struct,
    xxhash64,
)

from haulscope.functions.geo import EARTH_RADIUS_KM, arc_to_chord_km, is_valid_position
from haulscope.operators import cubes
from haulscope.operators.cubes import CUBE_COLUMNS, SUBDIVISION_FACTOR, TICKS_PER_KM
from haulscope.operators.skew import fits_broadcast, salted_join
from haulscope.operators.subdivision import (
    INDEX_SCHEMA,
    PLACE_POINT_COLUMNS,
    divide_cubes,
)
from haulscope.session import (
    materialize,
    materialize_with_metric,
    get_shuffle_partitions,
)

# Cubes with more candidates than this are sharded, so that no single task collects them all.
CANDIDATES_PER_SHARD = 50_000

# Subdivision is expensive relative to its input size, so tasks are sized by rows rather than bytes.
_CANDIDATES_PER_TASK = 6_000

_CANDIDATE_COLUMNS = ["rival_id", *cubes.point_columns("rival")]


class PlaceIndex:
    """Finds the nearest of ``places`` within ``radius_km``, or at any distance if that is None.

    Ties go to the lower ``place_id``. The index is built once and materialized to shared storage.
    """

    def __init__(self, places: DataFrame, radius_km: float | None):
        self._reach = (
            2 * EARTH_RADIUS_KM if radius_km is None else arc_to_chord_km(radius_km)
        )
        index, row_count, self._edges = _build_index(places, self._reach)
        key = cubes.cube_key()
        self._candidates = index.dropna().select(
            key.alias("cube"), *PLACE_POINT_COLUMNS
        )
        self._divided = index.filter("place_id IS NULL").select(key.alias("_divided"))
        self._fits = fits_broadcast(
            places.sparkSession, row_count * (1 + len(PLACE_POINT_COLUMNS))
        )

    def nearest(
        self, df: DataFrame, latitude: str = "latitude", longitude: str = "longitude"
    ) -> DataFrame:
        """Add ``place_id`` and ``distance_km``, both null where no place is within the radius.

        If the candidates fit ``maxBroadcastBytes``, ``df`` is never shuffled. Otherwise, distinct
        positions are searched and the results joined back with a salted join, because docks repeat
        the same position and create hot keys.
        """
        search = self._search_broadcast if self._fits else self._search_shuffled
        distance = cubes.ticks_to_km(col("_ticks")).alias("distance_km")
        return search(df, [latitude, longitude]).select(
            *df.columns, "place_id", distance
        )

    def _search_broadcast(self, df: DataFrame, position_cols: list[str]) -> DataFrame:
        """Join the candidates within the radius, then drop those for which a better one exists.

        A join plus an anti join stays in whole-stage codegen, which is many times faster than a
        higher-order function over an array of candidates, and needs no aggregation.
        """
        df = self._in_undivided_cubes(cubes.with_point(df, "_here", *position_cols))
        ticks = cubes.ticks_between("_here", "place")
        in_radius = (col("_cube") == col("place_cube")) & (ticks <= self._reach_ticks)
        tie_breaker = (col("rival_id") < col("place_id")).cast("int")
        is_better = cubes.ticks_between("_here", "rival") < col("_ticks") + tie_breaker
        other_candidates = broadcast(
            self._candidates.toDF("rival_cube", *_CANDIDATE_COLUMNS)
        )
        return (
            df.join(
                broadcast(self._candidates.toDF("place_cube", *PLACE_POINT_COLUMNS)),
                in_radius,
                "left",
            )
            .withColumn("_ticks", ticks)
            .join(
                other_candidates,
                (col("_cube") == col("rival_cube")) & is_better,
                "anti",
            )
        )

    def _in_undivided_cubes(self, df: DataFrame) -> DataFrame:
        """Add ``_cube``, each row's leaf cube key, found by descending from the coarsest grid."""
        coarsest_edge, *finer_edges = self._edges
        key_at = partial(cubes.cube_key_at, "_address")
        df = df.withColumn("_address", cubes.address_of("_here"))
        df = df.withColumn("_cube", key_at(coarsest_edge))
        for edge in finer_edges:
            is_subdivided = key_at(edge * SUBDIVISION_FACTOR) == col("_divided")
            df = (
                df.join(broadcast(self._divided), is_subdivided, "left")
                .withColumn("_cube", nvl2("_divided", key_at(edge), "_cube"))
                .drop("_divided")
            )
        return df

    def _search_shuffled(self, df: DataFrame, position_cols: list[str]) -> DataFrame:
        positions = (
            df.select(position_cols)
            .filter(is_valid_position(*position_cols))
            .distinct()
        )
        cube_keys = array(
            *(cubes.cube_key_at("_address", edge) for edge in self._edges)
        )
        probes = (
            cubes.with_point(positions, "_here", *position_cols)
            .withColumn("_address", cubes.address_of("_here"))
            .withColumn("cube", explode(cube_keys))
        )
        nearest_places = (
            salted_join(
                probes, self._candidates, ["cube"], identity=[*position_cols, "cube"]
            )
            .withColumn("_ticks", cubes.ticks_between("_here", "place"))
            .filter(col("_ticks") <= self._reach_ticks)
            .groupBy(position_cols)
            .agg(F.min(struct("_ticks", "place_id")).alias("best"))
            .select(*position_cols, "best.*")
        )
        return salted_join(df, materialize(nearest_places), position_cols, "left")

    @property
    def _reach_ticks(self) -> float:
        return float(round(self._reach * TICKS_PER_KM))


def _build_index(
    places: DataFrame, reach_km: float
) -> tuple[DataFrame, int, list[float]]:
    """Return the index, its row count, and the edge lengths of its leaf cubes, largest first."""
    coarsest_edge = cubes.edge_covering(SUBDIVISION_FACTOR * reach_km)
    valid_places = places.filter(is_valid_position("plat", "plon"))
    points = cubes.with_point(valid_places, "place", "plat", "plon")
    pending = cubes.cubes_within(points, "place", reach_km, coarsest_edge)
    max_candidates = places.count()
    metrics = expr(
        "struct(count_if(pending), count_if(NOT pending), "
        "collect_set(if(pending OR place_id IS NULL, NULL, edge)))"
    )

    subdivide = partial(divide_cubes, reach_km=reach_km)
    index_parts, row_count, edges = [], 0, set()
    while max_candidates or not index_parts:
        subdivided = _collect_cube_candidates(pending, max_candidates).mapInArrow(
            subdivide, INDEX_SCHEMA
        )
        if max_candidates > CANDIDATES_PER_SHARD:
            # Deduplicate, because every shard of a cube emits the same subdivision marker.
            subdivided = subdivided.distinct()
        subdivided, (max_candidates, new_row_count, new_edges) = (
            materialize_with_metric(subdivided, metrics)
        )
        index_parts.append(subdivided.filter("NOT pending"))
        pending = subdivided.filter("pending")
        row_count += new_row_count
        edges.update(new_edges)
    return (
        reduce(DataFrame.union, index_parts),
        row_count,
        sorted(edges, reverse=True) or [coarsest_edge],
    )


def _collect_cube_candidates(candidates: DataFrame, most: int) -> DataFrame:
    """Collect candidates into one ``places`` array per cube, or per shard of a hot cube.

    ``most`` is an upper bound on the candidates per cube. Counting is skipped when it is small.
    """
    num_partitions = min(
        most // _CANDIDATES_PER_TASK + 1,
        get_shuffle_partitions(candidates.sparkSession),
    )
    if most > CANDIDATES_PER_SHARD:
        num_shards = ceil(count("*") / CANDIDATES_PER_SHARD).alias("shards")
        candidates = salted_join(
            candidates, candidates.groupBy(CUBE_COLUMNS).agg(num_shards), CUBE_COLUMNS
        )
    else:
        candidates = candidates.withColumn("shards", lit(1))
    return (
        candidates.withColumn(
            "shard", xxhash64(*CUBE_COLUMNS, expr("pmod(hash(place_id), shards)"))
        )
        .repartition(num_partitions, "shard")
        .groupBy(*CUBE_COLUMNS, "shard", expr("shards > 1 AS sharded"))
        .agg(collect_list(struct(*PLACE_POINT_COLUMNS)).alias("places"))
    )
