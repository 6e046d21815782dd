"""Test outage, occupancy, hold-off and audit reports on cases small enough to verify by hand."""

from haulscope.operators.gazetteer import Gazetteer
from haulscope.plans import activity, quality, routes, tracks, traffic
from haulscope.sources.topic import decode_records
from tests.comparison import assert_rows_equal
from tests.tables import (
    STUCK_READING_FIELDS,
    STUCK_PAYLOAD_FIELDS,
    at,
    make_df,
    make_message,
    format_tracker_timestamp,
)


def make_status_readings(asset_id, statuses_by_minute):
    return [
        {"asset_id": asset_id, "event_time": at(minute), "shipment_status": status}
        for minute, status in statuses_by_minute.items()
    ]


def test_only_in_transit_reporting_gaps_are_outages(spark):
    rows = make_status_readings(
        "patchy",
        {0: "In Transit", 30: "In Transit", 61: "Delivered", 200: "In Transit"},
    )
    rows += make_status_readings("lost", {100: "In Transit"})
    outages_df = activity.find_outages(make_df(spark, "telemetry", rows))
    assert_rows_equal(
        outages_df.select(
            "asset_id", "silent_since", "heard_again_at", "silent_seconds"
        ),
        [("patchy", at(30), at(61), 1860.0), ("lost", at(100), None, 6000.0)],
    )


def test_peak_occupancy_uses_inclusive_intervals_and_carries_over_midnight(spark):
    midnight = 16 * 60
    intervals = [
        (0, 10),
        (10, 10),
        (10, midnight + 30),
        (20, 25),
        (midnight, midnight + 5),
    ]
    visits_df = spark.createDataFrame(
        [
            (7, reading_id, at(start), at(end))
            for reading_id, (start, end) in enumerate(intervals)
        ],
        ["place_id", "reading_id", "entered_at", "left_at"],
    )
    assert_rows_equal(
        tracks.compute_peak_occupancy(visits_df),
        [(7, at(0).date(), 4, 3), (7, at(midnight).date(), 1, 2)],
    )


def test_peak_occupancy_counts_overnight_visits_on_days_without_arrivals(spark):
    midnight, minutes_per_day = 16 * 60, 24 * 60
    intervals = [(7, 0, midnight + 30)] * 5 + [(7, midnight + 60, midnight + 70)]
    intervals += [(8, 0, midnight + minutes_per_day + 1)] * 3
    visits_df = spark.createDataFrame(
        [
            (place_id, n, at(start), at(end))
            for n, (place_id, start, end) in enumerate(intervals)
        ],
        ["place_id", "reading_id", "entered_at", "left_at"],
    )
    expected = [(7, 0, 5, 5), (7, 1, 1, 5), (8, 0, 3, 3), (8, 1, 0, 3), (8, 2, 0, 3)]
    assert_rows_equal(
        tracks.compute_peak_occupancy(visits_df),
        [
            (place_id, at(n * minutes_per_day).date(), *counts)
            for place_id, n, *counts in expected
        ],
    )


def test_hold_off_suppresses_short_episodes_but_not_open_episodes(spark):
    states = {
        0: STUCK_READING_FIELDS | {"logistics_delay": 1},
        5: {},
        6: STUCK_READING_FIELDS,
    }
    rows = [
        {"asset_id": "a", "event_time": at(minute)} | states[minute]
        for minute in states
    ]
    summary_df = traffic.summarize_alerts_by_hold_off(
        traffic.find_episodes(make_df(spark, "telemetry", rows))
    )
    assert_rows_equal(
        summary_df.filter("hold_off_minutes IN (5, 10)"),
        [(5, 2, 0, 1, 0), (10, 1, 1, 0, 1)],
    )


def test_late_message_during_congestion_causes_spurious_alert(spark):
    late_message = make_message(2, Timestamp=format_tracker_timestamp(at(-30)))
    messages = [
        make_message(1, **STUCK_PAYLOAD_FIELDS),
        late_message,
        make_message(3, **STUCK_PAYLOAD_FIELDS),
    ]
    records_df = decode_records(make_df(spark, "telemetry_topic", messages))
    assert_rows_equal(quality.compare_alert_orders(records_df), [("Van_1", 1, 1, 0)])


def test_single_outlier_wait_does_not_top_smoothed_ranking(spark):
    waits_by_city = {"Alba": [90], "Brill": [40] * 50, "Dale": [5] * 200}
    places = [
        {"plat": float(n), "plon": 1.0, "city": city}
        for n, city in enumerate(waits_by_city)
    ]
    rows = [
        {"latitude": place["plat"], "longitude": 1.0, "waiting_time": wait}
        for place in places
        for wait in waits_by_city[place["city"]]
    ]
    gazetteer = Gazetteer(make_df(spark, "places", places))
    ranking_df = routes.rank_routes_by_smoothed_wait(
        make_df(spark, "telemetry", rows), gazetteer
    )
    assert_rows_equal(
        ranking_df.select("city", "rank"), [("Brill", 1), ("Alba", 2), ("Dale", 3)]
    )
