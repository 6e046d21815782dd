"""Interpolating a simplified track must reproduce every original GPS fix within tolerance."""

import tracemalloc
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from haulscope.functions.expressions_sql import IS_FIX, HAS_ASSET_AND_TIME
from haulscope.plans.thinning import simplify_tracks, track_compression
from tests.comparison import assert_rows_equal, run_query, collect_sorted_rows
from tests.tables import at, make_df

ORDERED_FIXES = f"""
SELECT asset_id, reading_id, epoch_us(event_time) / 1e6 AS second,
       [cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))] AS point
FROM telemetry WHERE {HAS_ASSET_AND_TIME} AND {IS_FIX} ORDER BY asset_id, event_time, reading_id"""


def interpolation_error_km(fix, start_fix, end_fix):
    """Return the distance in km from a fix to its spherical interpolation between two others."""
    start = np.array(start_fix["point"])
    end = np.array(end_fix["point"])
    tangent = end - start * (start @ end)
    fraction = (fix["second"] - start_fix["second"]) / (
        end_fix["second"] - start_fix["second"] or 1
    )
    angle = fraction * np.arctan2(np.linalg.norm(tangent), start @ end)
    interpolated = start * np.cos(angle) + tangent / (
        np.linalg.norm(tangent) or 1
    ) * np.sin(angle)
    return 6371.0088 * np.linalg.norm(interpolated - fix["point"])


@pytest.mark.parametrize(
    ("tables", "share"), [("sample_dir", 0.5), ("awkward_dir", 1), ("empty_dir", 0)]
)
def test_dropped_fixes_can_be_interpolated_within_tolerance(
    spark, request, tables, share
):
    data_dir = request.getfixturevalue(tables)
    dropped_counts = dict(
        collect_sorted_rows(
            track_compression(spark, data_dir).select("reading_id", "dropped")
        )
    )
    fixes = run_query(ORDERED_FIXES, data_dir).to_pylist()
    assert len(dropped_counts) + sum(dropped_counts.values()) == len(fixes)
    assert len(dropped_counts) <= share * len(fixes)
    for _, track in groupby(fixes, lambda fix: fix["asset_id"]):
        track = list(track)
        retained_indices = [
            index
            for index, fix in enumerate(track)
            if fix["reading_id"] in dropped_counts
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(track) - 1)
        for start_fix, *dropped_fixes, end_fix in (
            track[a : b + 1] for a, b in pairwise(retained_indices)
        ):
            assert dropped_counts[end_fix["reading_id"]] == len(dropped_fixes)
            assert all(
                interpolation_error_km(fix, start_fix, end_fix) <= 0.5
                for fix in dropped_fixes
            )
            gaps = np.diff(
                [fix["second"] for fix in (start_fix, *dropped_fixes, end_fix)]
            )
            assert not dropped_fixes or gaps.max() <= 1800


def test_simplification_retains_endpoints_stops_and_gap_boundaries(spark):
    longitudes = {
        0: 179.8,
        5: 179.9,
        10: 180.0,
        15: -179.9,
        20: -179.9,
        25: -179.9,
        56: -179.9,
    }
    rows = [
        {
            "asset_id": "a",
            "event_time": at(minute),
            "latitude": 0.0,
            "longitude": longitude,
        }
        for minute, longitude in longitudes.items()
    ]
    simplified_df = simplify_tracks(make_df(spark, "telemetry", rows)).select(
        "event_time", "dropped"
    )
    assert_rows_equal(
        simplified_df, [(at(0), 0), (at(15), 2), (at(25), 1), (at(56), 0)]
    )


def test_udf_peak_memory_is_below_input_size_for_large_batch(spark, monkeypatch):
    captured_functions, arrow_udf = [], F.arrow_udf

    def spy_arrow_udf(return_type):
        return lambda function: captured_functions.append(function) or arrow_udf(
            return_type
        )(function)

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    simplify_tracks(make_df(spark, "telemetry", []))
    [simplify] = captured_functions

    steps = np.tile(np.arange(1000), 1000)
    fields = [steps * 10**6, steps, np.zeros(len(steps)), np.minimum(steps, 400) / 1000]
    fixes = pa.StructArray.from_arrays(
        fields, ["micros", "reading_id", "latitude", "longitude"]
    )
    blocks = pa.ListArray.from_arrays(np.arange(0, len(steps) + 1, 1000), fixes)
    tracemalloc.start()
    try:
        dropped_counts = simplify(blocks)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert dropped_counts.flatten().drop_null().to_pylist() == [0, 399, 598] * 1000
    assert peak_bytes < blocks.nbytes
