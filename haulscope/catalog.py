"""Registry of data directory jobs, keyed by name. Each takes at least ``(spark, data_dir)``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from haulscope.models import (
    anomalies,
    attribution,
    corridors,
    delay,
    forecasts,
    planning,
)
from haulscope.plans import (
    activity,
    delays,
    drift,
    geocoding,
    history,
    maps,
    master,
    network,
    quality,
    refine,
    relief,
    replay,
    report,
    retention,
    routes,
    scores,
    thinning,
    tracks,
    traffic,
    trips,
    uploads,
    waiting,
)
from haulscope.streaming import (
    alerts,
    boards,
    compaction,
    incidents,
    intake,
    jams,
    monitor,
    scoring,
    windows,
)

BATCH_JOBS = (
    activity.fleet_hourly_snapshot,
    activity.status_time_budget,
    activity.tracker_outages,
    delays.city_delay_reasons,
    delays.delay_cube,
    delays.top_delay_reasons,
    drift.live_feed_drift,
    geocoding.approx_nearest_place,
    geocoding.geocode_cache_upsert,
    geocoding.geocoder_reply_labels,
    geocoding.reverse_geocode,
    history.csv_history_upsert,
    history.history_dedup,
    maps.approx_active_assets,
    maps.approx_frequent_coordinates,
    maps.congestion_zones,
    maps.gazetteer_gaps,
    maps.wait_heatmap,
    master.master_rebuild_job,
    network.lane_fastest_paths,
    network.place_importance,
    quality.alert_order_audit,
    quality.history_quality_profile,
    quality.layer_reconciliation,
    quality.watermark_sizing,
    refine.batch_refine_job,
    relief.nearest_relief_asset,
    replay.csv_replay_job,
    report.batch_report_job,
    retention.history_retention_job,
    routes.route_ranking,
    routes.route_ranking_cached,
    routes.route_ranking_smoothed,
    routes.weekly_route_ranking,
    scores.asset_daily_trend,
    scores.asset_scores,
    scores.asset_scores_incremental,
    thinning.track_compression,
    tracks.asset_daily_distance,
    tracks.place_peak_occupancy,
    tracks.place_visits,
    tracks.position_spikes,
    traffic.alert_hold_off_sizing,
    traffic.congestion_city_ranking,
    traffic.congestion_episodes,
    traffic.traffic_alerts_backfill,
    traffic.traffic_transitions,
    trips.lane_performance,
    trips.shipment_trips,
    uploads.csv_ingest,
    uploads.csv_schema_inference,
    uploads.csv_validation,
    waiting.approx_wait_percentiles,
    waiting.wait_outliers,
    waiting.wait_windows_backfill,
)

STREAM_JOBS = (
    alerts.traffic_alerts_from_latest,
    alerts.traffic_alerts_stream,
    alerts.traffic_alerts_warm_start,
    boards.asset_latest_state_stream,
    boards.route_ranking_stream,
    boards.serving_asset_scores,
    boards.top_delay_reasons_stream,
    compaction.stream_output_compaction,
    incidents.alert_delay_join_stream,
    incidents.critical_assets_stream,
    incidents.stuck_escalation_stream,
    intake.topic_archive_stream,
    intake.topic_dead_letters,
    intake.topic_decode,
    intake.topic_dedup_stream,
    intake.topic_health_stream,
    jams.jam_nearby_stream,
    monitor.replay_to_alerts_job,
    monitor.stream_monitor_job,
    monitor.stream_monitor_live_job,
    scoring.delay_risk_stream,
    scoring.wait_anomaly_stream,
    windows.activity_sessions_stream,
    windows.sliding_wait_stream,
    windows.wait_windows_event_time,
    windows.wait_windows_stream,
    windows.wait_windows_wall_clock,
)

MODEL_JOBS = (
    anomalies.abnormal_asset_days,
    attribution.wait_attribution,
    corridors.route_corridor_discovery,
    delay.delay_prediction,
    delay.delay_reason_inference,
    forecasts.congestion_forecast,
    forecasts.trip_duration_prediction,
    forecasts.waiting_time_prediction,
    planning.asset_segments,
    planning.staging_sites,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for job in (*BATCH_JOBS, *STREAM_JOBS, *MODEL_JOBS)
}
