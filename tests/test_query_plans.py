"""Check physical plans for column pruning, predicate pushdown, shuffles and costly operators."""

import re
from datetime import date

import pytest

from haulscope.models.corridors import trip_shapes
from haulscope.plans import (
    activity,
    delays,
    geocoding,
    maps,
    relief,
    routes,
    scores,
    tracks,
    traffic,
    trips,
)
from haulscope.plans.readings import load_gazetteer, load_history, filter_by_days
from haulscope.sources.tables import load
from haulscope.sources.topic import decode_records
from tests.comparison import get_physical_plan
from tests.tables import at


@pytest.mark.parametrize(
    "job",
    [
        activity.fleet_hourly_snapshot,
        activity.status_time_budget,
        geocoding.reverse_geocode,
        maps.approx_frequent_coordinates,
        routes.weekly_route_ranking,
        tracks.place_visits,
        tracks.position_spikes,
        traffic.congestion_episodes,
        trips.shipment_trips,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas",
        get_physical_plan(job(spark, sample_dir)),
    )


def test_asset_scoring_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(scores.score_assets(load_history(spark, sample_dir)))
    columns = "asset_id:string,asset_utilization:double,logistics_delay:int"
    assert f"ReadSchema: struct<{columns}>" in plan


def test_delay_ranking_pushes_down_filters_and_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(delays.rank_delay_reasons(load_history(spark, sample_dir)))
    assert re.search(
        r"PushedFilters:.*logistics_delay,1.*logistics_delay_reason,None", plan
    )
    assert "TakeOrderedAndProject" in plan


def test_route_ranking_shuffles_only_aggregates(spark, sample_dir):
    plan = get_physical_plan(
        routes.rank_routes(
            load_history(spark, sample_dir), load_gazetteer(spark, sample_dir)
        )
    )
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan)) == {"city"}
    assert "WindowGroupLimit" in plan


def test_hops_use_single_window_partitioned_by_slice(spark, sample_dir):
    plan = get_physical_plan(tracks.find_hops(load_history(spark, sample_dir)))
    assert len(re.findall(r"\) Window\n", plan)) == 1
    assert re.search(r"hashpartitioning\(asset_id#\d+, _slice#", plan)


def test_payload_is_parsed_once_with_multiple_filters(spark, sample_dir):
    records = decode_records(load(spark, sample_dir, "telemetry_topic"))
    plan = get_physical_plan(records.where("waiting_time > 3 AND logistics_delay = 1"))
    assert plan.count("from_json(") == 1


def test_week_range_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(
        scores.filter_by_week_range(load_history(spark, sample_dir), at(-24 * 60), None)
    )
    assert re.search(r"PushedFilters:.*GreaterThanOrEqual\(event_time,2024-02-26", plan)


def test_outlier_date_is_pushed_down_as_separate_range(spark, sample_dir):
    days = [date(2024, 3, 3), date(1970, 1, 1), date(2024, 3, 2)]
    plan = get_physical_plan(filter_by_days(load_history(spark, sample_dir), days))
    [pushed_filters] = re.findall("PushedFilters:.*", plan)
    bounds = re.findall(r"\d{4}-\d\d-\d\d", pushed_filters)
    assert bounds == ["1970-01-01", "1970-01-02", "2024-03-02", "2024-03-04"]


@pytest.mark.parametrize(
    ("compute", "scans"), [(trip_shapes, 1), (relief.find_relief, 2)]
)
def test_history_scan_count_is_bounded(spark, awkward_dir, compute, scans):
    history = load_history(spark, awkward_dir)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    compute(history.mapInArrow(count_rows, history.schema)).toArrow()
    assert 0 < rows_scanned.value <= scans * history.count()
