"""Simplify each asset's track to the fixes needed to reconstruct it within a tolerance.

Tracks are split into fixed-size blocks whose endpoints are always kept, so a skewed asset is spread
across many tasks. Each block is simplified with Douglas-Peucker using time-synchronized distances:
the fix with the largest interpolation error is added back until all errors are within tolerance.
"""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from haulscope.functions.geo import EARTH_RADIUS_KM, arc_to_chord_km
from haulscope.functions.rules import MAX_GAP_SECONDS
from haulscope.operators.timeline import ASSET_HISTORY
from haulscope.plans.readings import load_history, filter_valid_fixes
from haulscope.session import resolve_job_dir
from haulscope.sources.tables import create_table

# Pickle this module by value so executors can run the NumPy code without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE_KM = 0.5
FIXES_PER_BLOCK = 1024

# Caps memory use: each fix needs a few hundred bytes, and a batch may hold thousands of full blocks.
_MAX_FIXES_PER_CHUNK = 2**15

# Safety margin so that rounding errors cannot push a dropped fix beyond the tolerance.
_MARGIN_KM = 1e-6


def simplify_tracks(
    readings: DataFrame, tolerance_km: float = TOLERANCE_KM
) -> DataFrame:
    """Return the retained fixes, each with the number of fixes ``dropped`` directly before it.

    Fixes on both sides of a reporting gap are retained, since gaps are not interpolated.
    """
    max_error = (arc_to_chord_km(tolerance_km) - _MARGIN_KM) / EARTH_RADIUS_KM

    @arrow_udf("array<int>")
    def count_dropped_udf(blocks: pa.Array) -> pa.Array:
        return _count_dropped_before(blocks, max_error)

    event_micros = unix_micros("event_time").alias("micros")
    fix = struct(event_micros, "reading_id", "latitude", "longitude")
    return (
        ASSET_HISTORY.with_running(
            filter_valid_fixes(readings), sums={"number": lit(1)}
        )
        .groupBy("asset_id", expr(f"(number - 1) div {FIXES_PER_BLOCK}"))
        .agg(sort_array(collect_list(fix)).alias("fix"))
        .withColumn("dropped", count_dropped_udf("fix"))
        .select("asset_id", inline(arrays_zip("fix", "dropped")))
        .filter(col("dropped").isNotNull())
        .select(
            "fix.reading_id",
            "asset_id",
            timestamp_micros("fix.micros").alias("event_time"),
            "fix.latitude",
            "fix.longitude",
            col("dropped").cast("bigint"),
        )
    )


def track_compression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simplify each asset's track with a 500-metre tolerance and write the result."""
    simplified = simplify_tracks(load_history(spark, data_dir))
    return create_table(simplified, f"{resolve_job_dir(spark, out_dir)}/thinned_tracks")


def _count_dropped_before(blocks: pa.ListArray, max_error: float) -> pa.ListArray:
    """Count the fixes dropped before each retained fix, chunk by chunk. Dropped fixes get null."""
    offsets = blocks.offsets.to_numpy() - blocks.offsets[0].as_py()
    chunk_starts = np.flatnonzero(
        np.diff(offsets[:-1] // _MAX_FIXES_PER_CHUNK, prepend=-1)
    )
    dropped = np.full(offsets[-1], -1, np.int32)
    for start, stop in pairwise([*chunk_starts.tolist(), len(blocks)]):
        micros, _, lat, lon = (
            field.to_numpy() for field in blocks[start:stop].flatten().flatten()
        )
        chunk_offsets = offsets[start : stop + 1] - offsets[start]
        keep_idx = np.flatnonzero(
            _compute_keep_mask(
                chunk_offsets, micros, np.radians(lat), np.radians(lon), max_error
            )
        )
        dropped[offsets[start] + keep_idx] = np.diff(keep_idx, prepend=-1) - 1
    return pa.ListArray.from_arrays(offsets, pa.array(dropped, mask=dropped < 0))


def _compute_keep_mask(
    offsets: np.ndarray,
    micros: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    max_error: float,
) -> np.ndarray:
    """Mark the fixes to keep across blocks. Each pass splits every segment that is over tolerance."""
    points = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    starts = np.union1d(
        offsets[:-1], np.flatnonzero(np.diff(micros) > MAX_GAP_SECONDS * 10**6) + 1
    )
    keep_mask = np.zeros(len(micros), bool)
    keep_mask[starts] = keep_mask[starts - 1] = True

    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        anchors = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(anchors, pending)
        left = anchors[segment_ids - 1]
        right = anchors[segment_ids]
        fraction = (micros[pending] - micros[left]) / np.maximum(
            micros[right] - micros[left], 1
        )
        interpolated = _interpolate_great_circle(points[left], points[right], fraction)
        errors = np.linalg.norm(interpolated - points[pending], axis=1)

        split_idx = np.lexsort((-errors, segment_ids))[
            np.diff(segment_ids, prepend=-1) > 0
        ]
        split_idx = split_idx[errors[split_idx] > max_error]
        keep_mask[pending[split_idx]] = True
        pending = pending[
            np.isin(segment_ids, segment_ids[split_idx]) & ~keep_mask[pending]
        ]
    return keep_mask


def _interpolate_great_circle(
    start: np.ndarray, end: np.ndarray, t: np.ndarray
) -> np.ndarray:
    """Spherically interpolate (slerp) between pairs of unit vectors at fraction ``t``."""
    chord, sum_norm = (
        np.linalg.norm(v, axis=1, keepdims=True) for v in (start - end, start + end)
    )
    angle_over_pi, t = 2 * np.arctan2(chord, sum_norm) / np.pi, t[:, None]
    weighted_sum = sum(
        v * w * np.sinc(w * angle_over_pi) for v, w in ((start, 1 - t), (end, t))
    )
    # Antipodal points have no unique shortest path. Return the Earth's centre to force a large error.
    return np.where(sum_norm > 1e-6, weighted_sum / np.sinc(angle_over_pi), 0)
