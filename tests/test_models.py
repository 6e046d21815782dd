"""Test that models beat a constant baseline on held-out rows without target leakage."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import left, lit

from haulscope.catalog import JOBS
from haulscope.functions.expressions_sql import IS_FIX
from haulscope.models import anomalies, corridors, delay, forecasts, planning
from haulscope.models.evaluation import DEFAULT_SPLIT
from haulscope.plans.activity_sql import OUTAGES_SQL
from haulscope.plans.readings import load_history
from haulscope.plans.trips_sql import TRIPS_SQL
from haulscope.sources.topic import FolderTopic
from haulscope.sources.topic_sql import RECORDS_SQL
from haulscope.streaming.job import Feed
from haulscope.streaming.scoring import delay_risk_stream
from tests.awkward_fleet import generate_edge_case_tables
from tests.comparison import (
    assert_rows_equal,
    pairwise_distances_km,
    run_query,
    collect_sorted_rows,
)
from tests.expected import JOB_SQL
from tests.side_by_side import side_by_side
from tests.tables import GrowingTopic, at, make_df, make_message, write_tables

SPLIT_TIMESTAMP_SQL = f"TIMESTAMPTZ '{DEFAULT_SPLIT}'"
TRAINING_ROWS_SQL = f"FROM telemetry WHERE event_time < {SPLIT_TIMESTAMP_SQL}"


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir, out_dir):
    def run_job(job):
        writes_metrics = job in (
            delay.delay_prediction,
            forecasts.waiting_time_prediction,
        )
        return (
            job(spark, sample_dir, out_dir)
            if writes_metrics
            else job(spark, sample_dir)
        )

    with side_by_side(request, run_job) as futures:
        yield futures


def scalar(sql, data_dir):
    return run_query(sql, data_dir)[0][0].as_py()


def area_under_curve(scored_pdf):
    ranks = scored_pdf.delay_probability.rank()
    positives = (scored_pdf.actual == 1).sum()
    negatives = (scored_pdf.actual == 0).sum()
    concordant_pairs = (
        ranks[scored_pdf.actual == 1].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * negatives)


@pytest.mark.parametrize("job", [delay.delay_prediction])
def test_delay_prediction_beats_base_rate(spark, sample_dir, out_dir, on_sample, job):
    scored_pdf = on_sample[job].result().toPandas()
    assert len(scored_pdf) == scalar(
        f"SELECT count(*) FROM telemetry WHERE event_time >= {SPLIT_TIMESTAMP_SQL}",
        sample_dir,
    )
    labeled_pdf = scored_pdf.dropna()
    base_rate = scalar(
        f"SELECT avg(logistics_delay) {TRAINING_ROWS_SQL} AND logistics_delay < 2",
        sample_dir,
    )
    model_brier, baseline_brier = (
        ((prediction - labeled_pdf.actual) ** 2).mean()
        for prediction in (labeled_pdf.delay_probability, base_rate)
    )
    assert (
        area_under_curve(labeled_pdf) >= 0.75 and model_brier <= 0.85 * baseline_brier
    )
    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/delay_prediction_quality"),
        [(len(labeled_pdf), model_brier, baseline_brier)],
    )


@pytest.mark.parametrize("job", [delay_risk_stream])
def test_delay_risk_stream_meets_auc_threshold(sample_dir, on_sample, job):
    scored_pdf = on_sample[job].result().toPandas()
    assert len(scored_pdf) == scalar(
        f"SELECT count(*) FROM ({RECORDS_SQL})", sample_dir
    )
    assert area_under_curve(scored_pdf.dropna()) >= 0.75


def test_delay_risk_stream_reuses_model_after_restart(
    spark, sample_dir, awkward_dir, tmp_path
):
    topic = GrowingTopic(tmp_path / "topic")
    for history_dir in (sample_dir, awkward_dir):
        topic.send([make_message(0, Traffic_Status="Heavy", Waiting_Time="nan")])
        scored_df = delay_risk_stream(
            spark, history_dir, str(tmp_path / "job"), Feed(FolderTopic(topic.path))
        )
    first, second = collect_sorted_rows(
        scored_df.select("msg_offset", "delay_probability")
    )
    assert (first[0], second[0]) == (1, 2) and first[1] == second[1]


@pytest.mark.parametrize("job", [forecasts.waiting_time_prediction])
def test_wait_prediction_beats_median_baseline(
    spark, sample_dir, out_dir, on_sample, job
):
    labeled_pdf = on_sample[job].result().toPandas().dropna()
    median = scalar(
        f"SELECT median(waiting_time) {TRAINING_ROWS_SQL} AND waiting_time >= 0",
        sample_dir,
    )
    model_mae, baseline_mae = (
        (prediction - labeled_pdf.actual).abs().mean()
        for prediction in (labeled_pdf.predicted_wait, median)
    )
    assert model_mae <= 0.85 * baseline_mae
    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/wait_prediction_quality"),
        [(len(labeled_pdf), model_mae, baseline_mae)],
    )


@pytest.mark.parametrize("job", [delay.delay_reason_inference])
def test_delay_reason_inference_beats_majority_class_baseline(
    sample_dir, on_sample, job
):
    classes = run_query(
        f"""SELECT logistics_delay_reason FROM telemetry
            WHERE event_time < {SPLIT_TIMESTAMP_SQL} AND logistics_delay = 1 AND logistics_delay_reason <> 'None'
            GROUP BY 1 QUALIFY count(*) >= sum(count(*)) OVER () / 100 ORDER BY count(*) DESC""",
        sample_dir,
    )[0].to_pylist()
    scored_pdf = on_sample[job].result().toPandas()
    assert scored_pdf.predicted_reason.isin(classes).all()
    labeled_pdf = scored_pdf[scored_pdf.known_reason.isin(classes)]
    accuracy = (labeled_pdf.predicted_reason == labeled_pdf.known_reason).mean()
    assert accuracy >= (labeled_pdf.known_reason == classes[0]).mean() + 0.08


@pytest.mark.parametrize("job", [forecasts.trip_duration_prediction])
def test_trip_duration_prediction_beats_median_baseline(sample_dir, on_sample, job):
    trips_sql = f"FROM ({TRIPS_SQL}) WHERE origin_place_id <> destination_place_id"
    median = scalar(
        f"SELECT median(duration_seconds) {trips_sql} AND ended_at < {SPLIT_TIMESTAMP_SQL}",
        sample_dir,
    )
    scored_pdf = on_sample[job].result().toPandas()
    assert len(scored_pdf) == scalar(
        f"SELECT count(*) {trips_sql} AND departed_at >= {SPLIT_TIMESTAMP_SQL}",
        sample_dir,
    )
    model_error, baseline_error = (
        (prediction - scored_pdf.actual_seconds).abs().median()
        for prediction in (scored_pdf.predicted_seconds, median)
    )
    assert model_error <= 0.85 * baseline_error


@pytest.mark.parametrize("job", [forecasts.congestion_forecast])
def test_congestion_forecast_beats_base_rate(sample_dir, on_sample, job):
    base_rate = scalar(
        f"""SELECT count(*) FILTER (traffic_status = 'Heavy') / count(*) FROM telemetry
            WHERE {IS_FIX} AND shipment_status = 'In Transit' AND event_time < {SPLIT_TIMESTAMP_SQL}""",
        sample_dir,
    )
    cells_pdf = on_sample[job].result().toPandas()
    model_error, baseline_error = (
        cells_pdf.readings @ (prediction - cells_pdf.actual_share) ** 2
        for prediction in (cells_pdf.forecast_share, base_rate)
    )
    assert model_error <= 0.85 * baseline_error


@pytest.mark.parametrize(
    ("job", "key", "answers", "low", "high"),
    [
        (
            delay.delay_prediction,
            1,
            {"logistics_delay": 0, "logistics_delay_reason": "x"},
            0,
            1,
        ),
        (
            forecasts.waiting_time_prediction,
            1,
            {"waiting_time": 999, "logistics_delay": 0},
            0,
            400,
        ),
        (forecasts.congestion_forecast, 3, {"traffic_status": "Clear"}, 0, 1),
        (
            forecasts.trip_duration_prediction,
            1,
            {"traffic_status": "Clear", "waiting_time": 999},
            1,
            1e7,
        ),
        (
            delay.delay_reason_inference,
            1,
            {"logistics_delay_reason": "x"},
            "",
            "\U0010ffff",
        ),
    ],
)
def test_edge_case_rows_are_scored_without_target_leakage(
    spark, awkward_dir, tmp_path, job, key, answers, low, high
):
    tables = generate_edge_case_tables()
    for row in tables["telemetry"]:
        if row["event_time"] and row["event_time"] >= DEFAULT_SPLIT:
            row.update(answers)

    def predict(data_dir):
        result_df = job(spark, data_dir)
        return result_df.select(*result_df.columns[:key], result_df.columns[-1])

    original_predictions = collect_sorted_rows(predict(awkward_dir))
    assert original_predictions and all(
        low <= row[-1] <= high for row in original_predictions
    )
    assert_rows_equal(predict(write_tables(tmp_path, **tables)), original_predictions)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    with side_by_side(request, lambda job: job(spark, empty_dir).collect()) as futures:
        yield futures


@pytest.mark.parametrize("job", [job for job in JOBS.values() if job not in JOB_SQL])
def test_empty_input_returns_empty_result(empty_results, job):
    assert empty_results[job].result() == []


def assert_sites_match_delays(sites, data_dir):
    delay_positions = run_query(
        f"SELECT latitude, longitude FROM telemetry WHERE {IS_FIX} AND logistics_delay = 1",
        data_dir,
    )
    delay_positions = delay_positions.to_pandas().values
    sites = sites.toPandas().sort_values(["latitude", "longitude"])
    assert sites.site_id.tolist() == list(range(1, 21))
    distances = pairwise_distances_km(
        delay_positions, sites[["latitude", "longitude"]].values
    )
    for site_index, site in enumerate(sites.itertuples()):
        in_cluster = distances.argmin(axis=1) == site_index
        assert in_cluster.sum() == site.readings
        assert site.rms_km == pytest.approx(
            math.sqrt((distances[in_cluster, site_index] ** 2).mean()), abs=1e-6
        )
        lat, lon = np.radians(delay_positions[in_cluster]).T
        x = np.cos(lat) @ np.cos(lon)
        y = np.cos(lat) @ np.sin(lon)
        z = np.sin(lat).sum()
        centroid = np.degrees([[math.atan2(z, math.hypot(x, y)), math.atan2(y, x)]])
        assert (
            pairwise_distances_km(centroid, np.array([[site.latitude, site.longitude]]))
            <= 10
        )
    return math.sqrt((distances.min(axis=1) ** 2).mean())


@pytest.mark.parametrize("job", [planning.staging_sites])
def test_staging_sites_are_near_delays_and_stable_after_repartition(
    spark, sample_dir, on_sample, job
):
    sites_df = on_sample[job].result()
    assert assert_sites_match_delays(sites_df, sample_dir) <= 100
    assert_rows_equal(
        planning.propose_sites(load_history(spark, sample_dir).repartition(5)),
        collect_sorted_rows(sites_df),
    )


def test_staging_sites_handle_polar_coordinates(spark, awkward_dir):
    assert_sites_match_delays(planning.staging_sites(spark, awkward_dir), awkward_dir)


def test_small_remote_delay_cluster_gets_site_deterministically(spark):
    readings_df = spark.range(200_020).selectExpr(
        "if(id < 20, -40, 45) + id % 450 / 450D AS latitude",
        "if(id < 20, 170, 5) + id div 450 / 450D AS longitude",
        "1 AS logistics_delay",
    )
    sites_df = planning.propose_sites(readings_df)
    assert_rows_equal(sites_df.where("latitude < 0").agg(F.sum("readings")), [(20,)])
    assert_rows_equal(
        planning.propose_sites(readings_df.repartition(3)),
        collect_sorted_rows(sites_df),
    )


def test_small_input_gets_one_site_per_distinct_position(spark):
    positions = [
        (10.0, 180.0),
        (10.0, -180.0),
        (90.0, 1.0),
        (90.0, 2.0),
        (5.0, 5.0),
        (5.0, 5.00001),
    ]
    rows = [
        {"latitude": lat, "longitude": lon, "logistics_delay": 1}
        for lat, lon in positions
    ]
    sites_df = planning.propose_sites(make_df(spark, "telemetry", rows))
    assert_rows_equal(
        sites_df.select("site_id", F.round("latitude", 6), "readings"),
        [(1, 5.0, 1), (2, 5.0, 1), (3, 10.0, 2), (4, 90.0, 2)],
    )


@pytest.mark.parametrize("job", [planning.asset_segments])
def test_segments_have_low_variance_and_are_numbered_by_utilization(on_sample, job):
    assets_pdf = on_sample[job].result().toPandas()
    scaled_pdf = assets_pdf[list(planning.PROFILE)] / assets_pdf[
        list(planning.PROFILE)
    ].std(ddof=0)
    within_cluster_sse = (
        (scaled_pdf - scaled_pdf.groupby(assets_pdf.segment).transform("mean")) ** 2
    ).values.sum()
    assert (
        within_cluster_sse
        <= 0.35 * ((scaled_pdf - scaled_pdf.mean()) ** 2).values.sum()
    )
    segment_means = assets_pdf.groupby("segment").avg_utilization.mean()
    assert (
        segment_means.index.tolist() == [1, 2, 3, 4]
        and segment_means.is_monotonic_increasing
    )


def test_segments_group_identical_profiles_and_exclude_assets_with_insufficient_data(
    spark,
):
    utilization_by_asset = {
        "a": 10.0,
        "b": 10.0,
        "c": 90.0,
        "no value": float("nan"),
        None: 50.0,
    }
    rows = [
        {"asset_id": a, "asset_utilization": u, "waiting_time": 5}
        for a, u in utilization_by_asset.items()
    ] * 20
    rows += [{"asset_id": "too few", "asset_utilization": 1.0, "waiting_time": 5}] * 19
    segments_df = planning.segment_assets(make_df(spark, "telemetry", rows))
    assert_rows_equal(
        segments_df.select("asset_id", "segment"), [("a", 1), ("b", 1), ("c", 2)]
    )


def test_only_days_with_injected_anomalies_are_flagged(spark):
    rng = Random(5)
    injected_anomalies = {
        ("Van_0", 3): "avg_utilization",
        ("Van_1", 9): "avg_waiting_time",
        ("Van_2", 0): "road_speed_kmh",
        ("Van_3", 6): "seconds_per_report",
    }

    def make_daily_readings(asset_id, day, base_utilization):
        scale_factors = {
            metric: rng.uniform(0.9, 1.1) for metric in anomalies.ANOMALY_METRICS
        }
        if anomalous_metric := injected_anomalies.get((asset_id, day)):
            scale_factors[anomalous_metric] *= 0.3
        minutes = [n * 5 * scale_factors["seconds_per_report"] for n in range(20)]
        return [
            {
                "asset_id": asset_id,
                "event_time": at(minute) + timedelta(days=day),
                "latitude": 45 + minute / 111 * scale_factors["road_speed_kmh"],
                "longitude": 180.0,
                "shipment_status": (
                    "In Transit" if minute < minutes[-1] else "Delivered"
                ),
                "waiting_time": round(40 * scale_factors["avg_waiting_time"]),
                "asset_utilization": base_utilization
                * scale_factors["avg_utilization"],
            }
            for minute in minutes
        ]

    rows = [
        row
        for n in range(6)
        for day in range(12)
        for row in make_daily_readings(f"Van_{n}", day, 80 - 13 * n)
    ]
    rows += [
        rows[0]
        | {
            "latitude": 0.0,
            "longitude": 0.0,
            "asset_utilization": float("nan"),
            "waiting_time": -1,
        }
    ]
    rows += [
        *make_daily_readings("new", 0, 1),
        {"asset_id": "Van_5", "event_time": at(10**5), "waiting_time": 900},
        {},
    ]
    scored_df = anomalies.score_days(
        anomalies.compute_daily_metrics(make_df(spark, "telemetry", rows))
    )
    assert_rows_equal(
        scored_df.where("is_abnormal").select("asset_id", "day", "main_sign"),
        [("Van_5", at(10**5).date(), "readings")]
        + [
            (asset_id, at(0).date() + timedelta(days=day), metric)
            for (asset_id, day), metric in injected_anomalies.items()
        ],
    )
    assert_rows_equal(scored_df.where("score IS NULL").select("asset_id"), [("new",)])


def test_in_transit_reporting_gap_and_tracker_failure_are_anomalies(spark):
    slots_by_day = {day: range(96) for day in range(10)}
    slots_by_day |= {3: [*range(40), *range(64, 96)], 9: range(6)}
    rows = [
        {
            "asset_id": "Van_1",
            "event_time": at(15 * slot - 8 * 60) + timedelta(days=day),
            "shipment_status": "In Transit",
        }
        for day in slots_by_day
        for slot in slots_by_day[day]
    ]
    scored_df = anomalies.score_days(
        anomalies.compute_daily_metrics(make_df(spark, "telemetry", rows))
    )
    assert_rows_equal(
        scored_df.where("is_abnormal").select(
            "readings", "silent_road_hours", "main_sign"
        ),
        [(72, 6.25, "silent_road_hours"), (6, 0.0, "readings")],
    )


def test_duplicate_rows_and_single_missing_reading_are_not_anomalies(spark):
    minutes_by_day = {day: list(range(0, 60, 5)) for day in range(8)}
    minutes_by_day[2] *= 2
    minutes_by_day[5].remove(30)
    rows = [
        {"asset_id": "Van_1", "event_time": at(minute) + timedelta(days=day)}
        for day in minutes_by_day
        for minute in minutes_by_day[day]
    ]
    scored_df = anomalies.score_days(
        anomalies.compute_daily_metrics(make_df(spark, "telemetry", rows))
    )
    assert scored_df.where("score IS NOT NULL AND NOT is_abnormal").count() == len(
        minutes_by_day
    )


@pytest.mark.parametrize("job", [anomalies.abnormal_asset_days])
def test_anomaly_rate_is_high_on_outage_days_and_low_otherwise(
    sample_dir, on_sample, job
):
    anomaly_rate_sql = f"""
        SELECT outage IS NOT NULL, avg(is_abnormal::INT) FROM days LEFT JOIN (
            SELECT DISTINCT asset_id, silent_since::DATE AS day, true AS outage FROM ({OUTAGES_SQL})
        ) USING (asset_id, day) GROUP BY ALL"""
    rate_by_outage = dict(
        collect_sorted_rows(
            run_query(anomaly_rate_sql, sample_dir, days=on_sample[job].result())
        )
    )
    assert rate_by_outage[True] > 0.8 and rate_by_outage[False] < 0.05


def make_route_readings(
    asset_id, amplitude_km, backwards=False, start=179.5, bends=1, returns=False
):
    steps = [step / 20 for step in range(21)][:: -1 if backwards else 1]
    steps += steps[-2::-1] if returns else []
    return [
        {
            "asset_id": asset_id,
            "event_time": at(5 * index),
            "latitude": 10.06 + amplitude_km / 111 * math.sin(bends * math.pi * step),
            "longitude": (start + 0.06 + step + 180) % 360 - 180,
            "shipment_status": (
                "In Transit" if 0 < index < len(steps) - 1 else "Loading"
            ),
        }
        for index, step in enumerate(steps)
    ]


def test_mirrored_routes_form_separate_corridors_and_no_trips_are_dropped(
    spark, tmp_path
):
    sides = [("left", 20), ("right", -20)]
    trips = [
        make_route_readings(f"{side} {n}", km + n / 3, bends=2)
        for side, km in sides
        for n in range(6)
    ]
    trips.append(make_route_readings("left and back", 20, bends=2, returns=True))
    trips.append(
        [
            row | {"latitude": 5.0, "longitude": 5.0}
            for row in make_route_readings("in the yard", 0)
        ]
    )
    data_dir = write_tables(tmp_path, telemetry=[row for trip in trips for row in trip])
    result_df = corridors.route_corridor_discovery(spark, data_dir)
    assert_rows_equal(
        result_df.groupBy(
            left("asset_id", lit(4)), "corridor_trips", "leaves_corridor"
        ).count(),
        [("left", 7, False, 7), ("righ", 6, False, 6), ("in t", None, False, 1)],
    )


def test_distinct_routes_with_same_endpoints_form_separate_corridors(spark, tmp_path):
    rows = [
        row
        for n in range(6)
        for row in make_route_readings(f"direct {n}", n / 3 - 1, backwards=n % 2)
    ]
    rows += [
        row
        for n in range(5)
        for row in make_route_readings(f"northern {n}", 30 + n / 3)
    ]
    rows += make_route_readings("detour", -14) + make_route_readings(
        "alone", 0, start=20.0
    )
    rows[10]["latitude"] += 1.0
    result_df = corridors.route_corridor_discovery(
        spark, write_tables(tmp_path, telemetry=rows), str(tmp_path)
    )
    trips_pdf = result_df.toPandas().set_index("asset_id")

    direct_ids, northern_ids = (
        set(trips_pdf.corridor_id.filter(like=route))
        for route in ("direct", "northern")
    )
    assert len(direct_ids) == len(northern_ids) == 1 and direct_ids != northern_ids
    assert trips_pdf.index[trips_pdf.leaves_corridor].tolist() == ["detour"]
    assert {trips_pdf.corridor_id["detour"]} == direct_ids and trips_pdf.corridor_id[
        "alone"
    ] is None
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/corridors").select("corridor_trips"),
        [(5,), (7,)],
    )


@pytest.mark.parametrize("job", [corridors.route_corridor_discovery])
def test_most_sample_trips_stay_within_a_corridor(on_sample, job):
    trips_pdf = on_sample[job].result().toPandas()
    assert trips_pdf.trip_id.is_unique
    assert (
        trips_pdf.corridor_id.notna().mean() > 0.6
        and trips_pdf.leaves_corridor.mean() < 0.15
    )
