"""Executor-side step of building a place index: subdivide cubes that have too many candidates.

In each child cube, the place nearest to the centre is the anchor. A candidate that is farther than
the anchor from every point of that cube is pruned, since it can never be the nearest neighbour.
"""

import itertools
import sys
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from haulscope.functions.geo import EARTH_RADIUS_KM
from haulscope.operators.cubes import (
    CUBE_COLUMNS,
    MARGIN_KM,
    SMALLEST_EDGE_KM,
    SUBDIVISION_FACTOR,
    point_columns,
)

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLACE_POINT_COLUMNS = ["place_id", *point_columns("place")]

# A null place_id marks a subdivided cube. A pending cube needs another pass.
INDEX_SCHEMA = (
    "edge double, cube_x bigint, cube_y bigint, cube_z bigint, "
    "place_id bigint, place_x double, place_y double, place_z double, pending boolean"
)

# Cubes with more candidates than this are subdivided. Each extra grid level adds a probe to
# every lookup, so small cubes have a higher limit.
_MAX_LEAF_CANDIDATES = 8
_MAX_SMALL_LEAF_CANDIDATES = 32
_SMALL_EDGE_KM = 16.0

_CORNERS = np.array(list(itertools.product((0, 1), repeat=3)))


class _CubeCandidates(NamedTuple):
    """Candidate places for cubes of one size. ``group`` identifies each candidate's cube."""

    edge: float
    group: np.ndarray
    cube: np.ndarray
    place_id: np.ndarray
    point: np.ndarray

    def take(self, indexer: np.ndarray) -> Self:
        return type(self)(self.edge, *(values[indexer] for values in self[1:]))


def divide_cubes(
    batches: Iterator[pa.RecordBatch], reach_km: float
) -> Iterator[pa.RecordBatch]:
    """Subdivide cubes of one size, each with a ``places`` list, into ``INDEX_SCHEMA`` rows.

    A ``sharded`` row holds a subset of its cube's places. It is subdivided once and its child cubes
    are marked pending, to be merged with those from the other shards.
    """
    for batch in filter(len, batches):
        candidates = _deduplicate_by_position(_read(batch))
        if candidates.edge >= SMALLEST_EDGE_KM * SUBDIVISION_FACTOR:
            is_sharded = batch["sharded"].to_numpy(zero_copy_only=False)[
                candidates.group
            ]
            yield _build_subdivision_markers(candidates.take(is_sharded))
            yield _as_batch(
                _subdivide(candidates.take(is_sharded), reach_km), pending=True
            )
            candidates = candidates.take(~is_sharded)

        while (
            len(candidates.group)
            and candidates.edge >= SMALLEST_EDGE_KM * SUBDIVISION_FACTOR
        ):
            leaf_limit = (
                _MAX_LEAF_CANDIDATES
                if candidates.edge > _SMALL_EDGE_KM
                else _MAX_SMALL_LEAF_CANDIDATES
            )
            exceeds_limit = np.bincount(candidates.group)[candidates.group] > leaf_limit
            yield _as_batch(candidates.take(~exceeds_limit))
            yield _build_subdivision_markers(candidates.take(exceeds_limit))
            candidates = _subdivide(candidates.take(exceeds_limit), reach_km)
        yield _as_batch(candidates)


def _subdivide(candidates: _CubeCandidates, reach_km: float) -> _CubeCandidates:
    """Halve cube edges down to the next grid level, pruning at each step to limit the work."""
    target_edge = candidates.edge / SUBDIVISION_FACTOR
    while candidates.edge > target_edge:
        candidates = _prune_dominated_candidates(
            _split_into_octants(candidates, reach_km)
        )
    return candidates


def _split_into_octants(
    candidates: _CubeCandidates, reach_km: float
) -> _CubeCandidates:
    """Assign each candidate to its cube's octants that are in range and touch the Earth's surface."""
    edge = candidates.edge / 2
    cube = candidates.cube[:, None] * 2 + _CORNERS
    centre = (cube + 0.5) * edge
    surface_dist = np.abs(np.sqrt(_squares(centre)) - EARTH_RADIUS_KM)
    place_dist = np.sqrt(
        _squares(np.maximum(np.abs(candidates.point[:, None] - centre) - edge / 2, 0))
    )
    keep_mask = (surface_dist <= edge * np.sqrt(3) / 2 + MARGIN_KM) & (
        place_dist <= reach_km + MARGIN_KM
    )
    row_idx, octant_idx = np.nonzero(keep_mask)
    _, group = np.unique(
        candidates.group[row_idx] * len(_CORNERS) + octant_idx, return_inverse=True
    )
    return _CubeCandidates(
        edge,
        group,
        cube[keep_mask],
        candidates.place_id[row_idx],
        candidates.point[row_idx],
    )


def _prune_dominated_candidates(candidates: _CubeCandidates) -> _CubeCandidates:
    """Drop candidates that are farther than the anchor from every point in their cube.

    The difference between the squared distances to a place and to the anchor is linear across a
    cube. Its minimum is therefore at a corner, and equals its value at the centre minus the edge
    length times the Manhattan distance between the place and the anchor.
    """
    edge, group, cube, _, point = candidates
    sq_dist = _squares(point - (cube + 0.5) * edge)
    min_sq_dist = np.full(len(group), np.inf)
    np.minimum.at(min_sq_dist, group, sq_dist)
    excess = sq_dist - min_sq_dist[group]
    anchor = np.zeros_like(point)
    anchor[group[excess == 0]] = point[excess == 0]
    manhattan = np.abs(point - anchor[group]).sum(axis=1)
    return candidates.take(
        excess <= edge * manhattan + MARGIN_KM * (np.sqrt(sq_dist) + edge)
    )


def _deduplicate_by_position(candidates: _CubeCandidates) -> _CubeCandidates:
    """Keep the lowest id per cube and position: it wins ties, and subdividing cannot separate duplicates."""
    sorted_by_id = candidates.take(np.argsort(candidates.place_id))
    dedup_keys = np.column_stack(
        [sorted_by_id.group, sorted_by_id.point.round(9) + 0.0]
    )
    return sorted_by_id.take(np.unique(dedup_keys, axis=0, return_index=True)[1])


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i", vectors, vectors)


def _read(batch: pa.RecordBatch) -> _CubeCandidates:
    group = batch["places"].value_parent_indices().to_numpy()
    place_id, *point = (
        field.to_numpy() for field in batch["places"].flatten().flatten()
    )
    edge, *cube = (batch[name].to_numpy() for name in CUBE_COLUMNS)
    return _CubeCandidates(
        edge[0], group, np.column_stack(cube)[group], place_id, np.column_stack(point)
    )


def _build_subdivision_markers(candidates: _CubeCandidates) -> pa.RecordBatch:
    markers = candidates.take(np.unique(candidates.group, return_index=True)[1])
    null_ids = np.ma.masked_all_like(markers.place_id)
    zero_points = np.zeros_like(markers.point)
    return _as_batch(markers._replace(place_id=null_ids, point=zero_points))


def _as_batch(candidates: _CubeCandidates, pending: bool = False) -> pa.RecordBatch:
    # Sort by cube so that its candidates are contiguous in the hash table's memory.
    edge, group, cube, place_id, point = candidates.take(np.argsort(candidates.group))
    columns = [
        np.full(len(group), edge),
        *cube.T,
        place_id,
        *point.T,
        np.full(len(group), pending),
    ]
    return pa.record_batch(
        list(map(pa.array, columns)),
        names=[*CUBE_COLUMNS, *PLACE_POINT_COLUMNS, "pending"],
    )
