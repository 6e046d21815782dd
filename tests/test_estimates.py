"""Test that approximate jobs stay within their error bounds of the exact results."""

import pytest

from haulscope.functions.expressions_sql import (
    NORMALIZED_LONGITUDE,
    IS_FIX,
    HAS_ASSET_AND_TIME,
    UTC_DAY,
    VALID_POSITION,
)
from haulscope.plans.maps import approx_active_assets, approx_frequent_coordinates
from haulscope.plans.waiting import approx_wait_percentiles
from tests.comparison import assert_matches_sql, run_query
from tests.tables import at, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write more distinct assets, positions and waiting times than a sketch can store exactly.

    The final rows all share one frequent position.
    """
    rows = [
        {
            "asset_id": f"Van_{n * 7 % 40_000}",
            "event_time": at(n / 5),
            "latitude": 45.0 + n * 1e-6 * (n < 59_930),
            "longitude": 1.0,
            "waiting_time": n * n % 9973,
        }
        for n in range(60_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), telemetry=rows)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_assets_match_exact_counts(spark, data_dir):
    mismatches_sql = f"""
        WITH fixes AS (
            SELECT {UTC_DAY} AS day, floor(latitude) AS cell_y, floor({NORMALIZED_LONGITUDE}) AS cell_x,
                   asset_id
            FROM telemetry WHERE {HAS_ASSET_AND_TIME} AND {IS_FIX}
        ), exact AS (
            SELECT d.day, cell_y, cell_x, count(*) FILTER (f.day = d.day) AS readings,
                   count(DISTINCT asset_id) FILTER (f.day = d.day) AS in_day,
                   count(DISTINCT asset_id) AS in_week
            FROM (SELECT DISTINCT day, cell_y, cell_x FROM fixes) d
            JOIN fixes f USING (cell_y, cell_x)
            WHERE f.day BETWEEN d.day - 6 AND d.day GROUP BY ALL
        )
        FROM exact FULL JOIN found USING (day, cell_y, cell_x, readings)
        WHERE (assets_day = in_day AND assets_7d = in_week) IS NOT TRUE"""
    assert (
        run_query(
            mismatches_sql, data_dir, found=approx_active_assets(spark, data_dir)
        ).to_pylist()
        == []
    )


def test_approx_wait_percentiles_are_within_rank_error_bounds(spark, data_dir):
    within_bounds = " AND ".join(
        f"bool_or(wait = {column}) AND avg((wait < {column})::INT) <= {quantile} + 0.002"
        f" AND avg((wait <= {column})::INT) >= {quantile} - 0.002"
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
    )
    mismatches_sql = f"""
        WITH waits AS (
            SELECT unnest(['asset', 'fleet']) AS scope, unnest([asset_id, NULL]) AS asset_id,
                   waiting_time AS wait
            FROM telemetry WHERE waiting_time IS NOT NULL
        )
        SELECT w.scope, w.asset_id
        FROM waits w FULL JOIN found f
            ON w.scope = f.scope AND w.asset_id IS NOT DISTINCT FROM f.asset_id
        GROUP BY ALL HAVING (count(*) = max(n) AND {within_bounds}) IS NOT TRUE"""
    assert (
        run_query(
            mismatches_sql, data_dir, found=approx_wait_percentiles(spark, data_dir)
        ).to_pylist()
        == []
    )


def test_approx_frequent_coordinates_match_exact_counts(spark, data_dir):
    exact_sql = f"""
        SELECT latitude, longitude, count(*) AS estimated_readings,
               sum(count(*)) OVER ()::BIGINT AS total
        FROM telemetry WHERE {VALID_POSITION} GROUP BY latitude, longitude
        QUALIFY count(*) * 1000 >= total"""
    assert_matches_sql(
        approx_frequent_coordinates(spark, data_dir), exact_sql, data_dir
    )
