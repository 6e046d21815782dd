"""Test the broadcast and shuffle nearest-place searches against a brute-force search."""

import numpy as np
import pytest

from haulscope.operators import nearest
from haulscope.operators.gazetteer import Gazetteer
from haulscope.plans.geocoding import approx_nearest_place, reverse_geocode
from haulscope.plans.geocoding_sql import NEAREST_PLACE_LABELS_SQL
from haulscope.session import MAX_BROADCAST_BYTES, overridden
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    pairwise_distances_km,
    run_query,
)
from tests.tables import make_df, write_tables


def random_positions(seed, count):
    """Generate global positions with clusters at the poles, the antimeridian and a dense town."""
    rng = np.random.default_rng(seed)
    boxes = [(-90, 90, -180, 180), (89.5, 90, -180, 180), (-90, -89.9, -180, 180)]
    boxes += [(65, 66, 179, 181), (-1, 1, -1, 1), (48, 48.02, 2, 2.03), (47, 49, 1, 3)]
    positions = np.vstack(
        [rng.uniform(box[::2], box[1::2], (count, 2)) for box in boxes]
    )
    positions[:, 1] = (positions[:, 1] + 180) % 360 - 180
    return np.vstack(
        [
            positions,
            [(90, 0), (90, 50), (65.5, 180), (65.5, -180), (0, 0.01), (0, -0.01)],
        ]
    )


def make_places(positions):
    return [{"plat": lat, "plon": lon} for lat, lon in positions]


def make_readings(positions):
    return [{"latitude": lat, "longitude": lon} for lat, lon in positions]


@pytest.fixture(params=[2**30, 0], ids=["broadcast", "shuffled"])
def either_search(spark, request):
    with overridden(spark, {MAX_BROADCAST_BYTES: str(request.param)}):
        yield


def assert_nearest_within(spark, radius_km, places, positions):
    distances = pairwise_distances_km(positions, places)
    nearest_indices = distances.round(8).argmin(axis=1)
    expected = [
        (
            (n + 1, int(place_idx) + 1, float(km[place_idx]))
            if km[place_idx] <= radius_km
            else (n + 1, None, None)
        )
        for n, (place_idx, km) in enumerate(
            zip(nearest_indices, distances, strict=True)
        )
    ]
    gazetteer = Gazetteer(make_df(spark, "places", make_places(places)), radius_km)
    nearest_df = gazetteer.nearest(
        make_df(spark, "telemetry", make_readings(positions))
    )
    assert_rows_equal(
        nearest_df.select("reading_id", "place_id", "distance_km"), expected
    )


@pytest.mark.parametrize("radius_km", [0.2, 25.0, 900.0])
def test_finds_nearest_place_within_radius(spark, either_search, radius_km):
    assert_nearest_within(
        spark,
        radius_km,
        random_positions(1, 400),
        np.vstack([random_positions(2, 150), [(0, 0)]]),
    )


def test_sharding_handles_hot_cubes_and_duplicate_places(
    spark, either_search, monkeypatch
):
    monkeypatch.setattr(nearest, "CANDIDATES_PER_SHARD", 150)
    places = np.vstack([random_positions(5, 300), [(48.01, 2.01)] * 1000])
    assert_nearest_within(
        spark, 25.0, places, np.vstack([random_positions(6, 150), [(48.01, 2.01)]])
    )


def test_distinguishes_places_closer_than_min_cube_size(spark):
    rng = np.random.default_rng(7)
    dense_positions = rng.uniform((48, 2), (48.0002, 2.0003), (400, 2))
    assert_nearest_within(spark, 25.0, dense_positions[:300], dense_positions[200:])


def test_labels_match_sql_on_edge_case_tables(spark, either_search, awkward_dir):
    assert_matches_sql(
        reverse_geocode(spark, awkward_dir), NEAREST_PLACE_LABELS_SQL, awkward_dir
    )


def test_labels_use_place_name_or_fallback(spark):
    places = [
        {"plat": 10.0, "plon": 10.0, "city": "", "town": "Brill", "county": "Dale"},
        {"plat": 0.0, "plon": 0.2, "city": "Çay", "town": "Brill"},
        {"plat": 30.0, "plon": 30.0, "city": ""},
        {"plat": 95.0, "plon": 40.0, "city": "Nowhere"},
    ]
    labels = {
        (10.1, 10.0): "Brill",
        (-0.04, 0.25): "Region (-0.0, 0.2)",
        (30.0, 30.0): "Unknown Location",
        (85.0, -140.0): "Location not found",
        (95.0, 40.0): "Lookup Error",
        (None, 10.0): "Lookup Error",
    }
    gazetteer = Gazetteer(make_df(spark, "places", places))
    labelled_df = gazetteer.label(make_df(spark, "telemetry", make_readings(labels)))
    assert_rows_equal(
        labelled_df.select("reading_id", "city"), enumerate(labels.values(), start=1)
    )


def assert_nearest_without_limit(spark, data_dir):
    actual = approx_nearest_place(spark, data_dir).toPandas()
    in_range = "abs({}) <= 90 AND abs({}) <= 180".format
    places = run_query(
        f"FROM places WHERE {in_range('plat', 'plon')}", data_dir
    ).to_pandas()
    counts = run_query(
        f"SELECT count(*) AS readings, count(DISTINCT (latitude, longitude)) AS positions "
        f"FROM telemetry WHERE {in_range('latitude', 'longitude')}",
        data_dir,
    )
    assert counts.to_pylist() == [
        {"readings": actual.readings.sum(), "positions": len(actual)}
    ]

    column_by_place_id = {
        place_id: column for column, place_id in enumerate(places.place_id)
    }
    positions = actual[["latitude", "longitude"]].values
    distances = pairwise_distances_km(positions, places[["plat", "plon"]].values)
    matched_distances = distances[
        np.arange(len(actual)), actual.place_id.map(column_by_place_id)
    ]
    np.testing.assert_allclose(actual.distance_km, matched_distances, atol=1e-3)
    np.testing.assert_allclose(matched_distances, distances.min(axis=1), atol=1e-6)


def test_unbounded_search_on_edge_case_tables(spark, awkward_dir):
    assert_nearest_without_limit(spark, awkward_dir)


@pytest.mark.parametrize(
    "places", [random_positions(3, 400), [(-48.0, -178.0)]], ids=["many", "one"]
)
def test_unbounded_search_on_global_positions(spark, tmp_path, places):
    tables = {
        "places": make_places(places),
        "telemetry": make_readings(random_positions(4, 150)),
    }
    assert_nearest_without_limit(spark, write_tables(tmp_path, **tables))


def test_unbounded_search_returns_null_without_valid_places(spark, tmp_path):
    tables = {
        "places": make_places([(99.0, 0.0)]),
        "telemetry": make_readings([(1.0, 2.0)] * 2),
    }
    result = approx_nearest_place(spark, write_tables(tmp_path, **tables))
    assert_rows_equal(result, [(1.0, 2.0, 2, None, None)])
