"""End-to-end job tests on small inputs, checked against hand-computed results instead of reference SQL."""

from math import log

import pytest

from haulscope.plans import (
    activity,
    delays,
    drift,
    maps,
    quality,
    relief,
    routes,
    traffic,
)
from haulscope.session import MAX_BROADCAST_BYTES, overridden
from haulscope.streaming import incidents
from tests.comparison import assert_rows_equal
from tests.tables import (
    STUCK_READING_FIELDS,
    STUCK_PAYLOAD_FIELDS,
    at,
    make_message,
    format_tracker_timestamp,
    write_tables,
)

DAY, WEEK = 24 * 60, 7 * 24 * 60
KM_PER_DEGREE = 111.1950802335329


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def make_reading(minute, asset="a", **values):
    return {"asset_id": asset, "event_time": at(minute), **values}


def make_position(latitude):
    return {"latitude": float(latitude), "longitude": 1.0}


def places(*names):
    return [{"plat": n / 2, "plon": 1.0, "city": name} for n, name in enumerate(names)]


def test_delay_cube_distinguishes_subtotals_from_null_status(run):
    rows = [
        make_reading(0, traffic_status="Heavy", logistics_delay=1, waiting_time=10),
        make_reading(1, traffic_status="Heavy", logistics_delay=2, waiting_time=20),
        make_reading(60, "b"),
    ]
    cube_df = run(delays.delay_cube, telemetry=rows)
    assert_rows_equal(
        cube_df.filter("rolled_up IN (3, 7)"),
        [
            (3, "Heavy", None, None, 2, 1, 0.5, 15.0, 1),
            (3, None, None, None, 1, 0, 0.0, None, 1),
            (7, None, None, None, 3, 1, 1 / 3, 15.0, 2),
        ],
    )
    assert cube_df.count() == 14


def test_snapshot_forward_fills_from_last_two_hours_only(run):
    rows = [
        make_reading(0, shipment_status="Loading"),
        make_reading(30, traffic_status="Clear"),
    ]
    assert_rows_equal(
        run(activity.fleet_hourly_snapshot, telemetry=rows),
        [
            ("a", at(0), 1, 0.0, "Loading", None, None),
            ("a", at(60), 2, 1800.0, "Loading", "Clear", None),
            ("a", at(120), 2, 5400.0, None, "Clear", None),
        ],
    )


def test_status_lasts_until_next_reading_unless_tracker_was_offline(run):
    readings = [
        (0, "Loading", 10.0),
        (10, "Loading", 50.0),
        (40, "Delivered", 99.0),
        (71, None, 1.0),
    ]
    rows = [
        make_reading(m, shipment_status=s, asset_utilization=u) for m, s, u in readings
    ] + [make_reading(81)]
    assert_rows_equal(
        run(activity.status_time_budget, telemetry=rows),
        [
            ("a", "Loading", 2400.0, 0.8, 40.0),
            ("a", "Delivered", 0.0, 0.0, None),
            ("a", None, 600.0, 0.2, 1.0),
        ],
    )


def test_transitions_are_not_counted_across_null_status_or_long_gap(run):
    status_by_minute = {
        0: "Clear",
        5: "Clear",
        10: "Heavy",
        15: None,
        40: "Clear",
        70: "Heavy",
        101: "Clear",
    }
    rows = [
        make_reading(minute, traffic_status=status)
        for minute, status in status_by_minute.items()
    ]
    assert_rows_equal(
        run(traffic.traffic_transitions, telemetry=rows),
        [(8, "Clear", "Clear", 1, 1 / 3), (8, "Clear", "Heavy", 2, 2 / 3)],
    )


def test_future_event_time_does_not_advance_watermark(run):
    event_minute_by_arrival = {60: 60, 61: 500, 62: 55, 63: 20, 64: 21}
    messages = [
        make_message(
            arrival_minute, Timestamp=format_tracker_timestamp(at(event_minute))
        )
        for arrival_minute, event_minute in event_minute_by_arrival.items()
    ]
    late_counts = {
        0: (3, 1, 2),
        1: (3, 1, 2),
        5: (2, 1, 1),
        10: (2, 1, 1),
        30: (2, 1, 1),
    }
    assert_rows_equal(
        run(quality.watermark_sizing, telemetry_topic=messages),
        [
            (minutes, 5, *late_counts.get(minutes, (0, 0, 0)))
            for minutes in (*late_counts, 60, 360)
        ],
    )


def test_layer_reconciliation_compares_only_overlapping_days(run):
    batch_rows = [make_reading(minute, waiting_time=5) for minute in (0, 1, 1, 2, -DAY)]
    wait_by_minute = {0: "5", 1: "6", 3: "", DAY: ""}
    messages = [
        make_message(minute, "a", Waiting_Time=wait)
        for minute, wait in wait_by_minute.items()
    ]
    result_df = run(
        quality.layer_reconciliation, telemetry=batch_rows, telemetry_topic=messages
    )
    assert_rows_equal(result_df, [(at(0).date(), "a", 2, 1, 1, 1)])


def test_relief_selects_nearest_other_asset_with_recent_delivery(run):
    candidates = [
        (59, "a", 1),
        (29, "stale", 1),
        (61, "later", 1),
        (30, "near", 1.5),
        (60, "far", 1.8),
    ]
    rows = [
        make_reading(60, **STUCK_READING_FIELDS, **make_position(1)),
        make_reading(60, "alone", **STUCK_READING_FIELDS, **make_position(3)),
    ]
    rows += [
        make_reading(m, asset_id, shipment_status="Delivered", **make_position(lat))
        for m, asset_id, lat in candidates
    ]
    assert_rows_equal(
        run(relief.nearest_relief_asset, telemetry=rows),
        [(1, "a", 6, "near", KM_PER_DEGREE / 2), (2, "alone", None, None, None)],
    )


def test_previous_week_rank_includes_labels_outside_top_n(spark, run):
    names = [f"Town {n}" for n in range(150)]
    rows = [
        make_reading(0, waiting_time=n // 2, **make_position(n / 2)) for n in range(150)
    ]
    rows += [
        make_reading(minute, waiting_time=7, **make_position(1))
        for minute in (WEEK, 3 * WEEK)
    ]
    with overridden(spark, {MAX_BROADCAST_BYTES: "0"}):
        ranking_df = run(
            routes.weekly_route_ranking, telemetry=rows, places=places(*names)
        )
    assert_rows_equal(
        ranking_df.filter("city IN ('Town 2', 'Town 139', 'Town 140')"),
        [
            (at(0).date(), "Town 140", 1, 70.0, 9, None, None),
            (at(WEEK).date(), "Town 2", 1, 7.0, 1, 147, 1.0),
            (at(3 * WEEK).date(), "Town 2", 1, 7.0, 1, None, None),
        ],
    )


def test_large_zone_has_single_id_and_full_cell_count_without_broadcasts(spark):
    cells_df = spark.range(900).selectExpr(
        "int(id div 30) AS cell_y", "int(id % 30) AS cell_x"
    )
    with overridden(spark, {MAX_BROADCAST_BYTES: "0"}):
        zones_df = maps.group_cells_into_zones(cells_df)
    assert_rows_equal(
        zones_df.groupBy("zone_y", "zone_x", "zone_cells").count(), [(0, 0, 900, 900)]
    )


def test_delay_reason_lift_is_ratio_of_city_share_to_fleet_share(run):
    delay_events = [(0, "Storm"), (0, "Storm"), (0, "Ice"), (0.5, "Ice"), (0.5, "None")]
    rows = [
        {"logistics_delay": 1, "logistics_delay_reason": reason, **make_position(lat)}
        for lat, reason in delay_events
    ]
    assert_rows_equal(
        run(delays.city_delay_reasons, telemetry=rows, places=places("Alba", "Brill")),
        [
            ("Alba", "Storm", 1, 2, 2 / 3, 4 / 3),
            ("Alba", "Ice", 2, 1, 1 / 3, 2 / 3),
            ("Brill", "Ice", 1, 1, 1.0, 2.0),
        ],
    )


def test_stuck_count_includes_assets_that_stop_reporting(run):
    messages = [
        make_message(0, "a", **STUCK_PAYLOAD_FIELDS),
        make_message(4, "b", **STUCK_PAYLOAD_FIELDS),
        make_message(10, "a"),
    ]
    assert_rows_equal(
        run(incidents.critical_assets_stream, telemetry_topic=messages),
        [(at(5), 2, 0, 2), (at(10), 0, 0, 2), (at(15), 0, 1, 1)],
    )


def test_gazetteer_gaps_are_cells_with_missing_or_unnamed_place(run):
    rows = [make_position(latitude) for latitude in (0, 0.5, 0.74, 9, 91)]
    assert_rows_equal(
        run(maps.gazetteer_gaps, telemetry=rows, places=places("Alba", None)),
        [(2, 4, 2, 1, 1), (36, 4, 1, 1, 0)],
    )


def test_drift_includes_bins_from_both_baseline_and_live_feed(run):
    result_df = run(
        drift.live_feed_drift,
        telemetry=[{"traffic_status": "Clear", "waiting_time": 5}],
        telemetry_topic=[make_message(0, Traffic_Status="Heavy", Waiting_Time="4")],
    )
    assert_rows_equal(
        result_df.filter("field IN ('traffic_status', 'waiting_time')").drop("day"),
        [("traffic_status", 1, 2, log(3)), ("waiting_time", 1, 1, 0.0)],
    )
