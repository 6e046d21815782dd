"""Map each deterministic job to the reference SQL that computes its expected result."""

from haulscope.plans import (
    activity,
    activity_sql,
    delays,
    delays_sql,
    drift,
    drift_sql,
    geocoding,
    geocoding_sql,
    history,
    history_sql,
    maps,
    maps_sql,
    master,
    master_sql,
    quality,
    quality_sql,
    refine,
    refine_sql,
    relief,
    relief_sql,
    replay,
    replay_sql,
    report,
    report_sql,
    retention,
    retention_sql,
    routes,
    routes_sql,
    scores,
    scores_sql,
    tracks,
    tracks_sql,
    traffic,
    traffic_sql,
    trips,
    trips_sql,
    uploads,
    uploads_sql,
    waiting,
    waiting_sql,
)
from haulscope.sources import topic_sql
from haulscope.streaming import (
    alerts,
    alerts_sql,
    boards,
    boards_sql,
    incidents,
    incidents_sql,
    intake,
    intake_sql,
    jams,
    jams_sql,
    monitor,
    monitor_sql,
    scoring,
    scoring_sql,
    windows,
    windows_sql,
)

TABLE_JOB_SQL = {
    activity.fleet_hourly_snapshot: activity_sql.HOURLY_SNAPSHOTS_SQL,
    activity.status_time_budget: activity_sql.TIME_PER_STATUS_SQL,
    activity.tracker_outages: activity_sql.OUTAGES_SQL,
    delays.city_delay_reasons: delays_sql.REASONS_BY_CITY_SQL,
    delays.delay_cube: delays_sql.DELAY_CUBE_SQL,
    delays.top_delay_reasons: delays_sql.TOP_DELAY_REASONS_SQL,
    drift.live_feed_drift: drift_sql.FEED_DRIFT_SQL,
    geocoding.geocode_cache_upsert: geocoding_sql.GEOCODE_CACHE_SQL,
    geocoding.geocoder_reply_labels: geocoding_sql.REPLY_LABELS_SQL,
    geocoding.reverse_geocode: geocoding_sql.NEAREST_PLACE_LABELS_SQL,
    history.csv_history_upsert: history_sql.MERGED_HISTORY_SQL,
    history.history_dedup: history_sql.DEDUPLICATED_HISTORY_SQL,
    maps.congestion_zones: maps_sql.CONGESTION_ZONES_SQL,
    maps.gazetteer_gaps: maps_sql.GAZETTEER_GAPS_SQL,
    maps.wait_heatmap: maps_sql.HEATMAP_SQL,
    monitor.replay_to_alerts_job: monitor_sql.REPLAYED_ALERT_TOTALS_SQL,
    master.master_rebuild_job: master_sql.REBUILT_MASTER_SQL,
    quality.alert_order_audit: quality_sql.ALERT_ORDER_DIFFERENCES_SQL,
    quality.history_quality_profile: quality_sql.FIELD_PROFILE_SQL,
    quality.layer_reconciliation: quality_sql.LAYER_DIFFERENCES_SQL,
    quality.watermark_sizing: quality_sql.WATERMARK_LOSSES_SQL,
    refine.batch_refine_job: refine_sql.REFINED_ROWS_SQL,
    relief.nearest_relief_asset: relief_sql.NEAREST_RELIEF_SQL,
    replay.csv_replay_job: replay_sql.REPLAYED_MESSAGES_SQL,
    report.batch_report_job: report_sql.REPORT_ROWS_SQL,
    retention.history_retention_job: retention_sql.TOTALS_BY_TIER_SQL,
    routes.route_ranking: routes_sql.ROUTE_RANKING_SQL,
    routes.route_ranking_cached: routes_sql.CACHED_ROUTE_RANKING_SQL,
    routes.route_ranking_smoothed: routes_sql.SMOOTHED_ROUTE_RANKING_SQL,
    routes.weekly_route_ranking: routes_sql.WEEKLY_ROUTE_RANKING_SQL,
    scores.asset_daily_trend: scores_sql.DAILY_TREND_SQL,
    scores.asset_scores: scores_sql.ASSET_SCORES_SQL,
    scores.asset_scores_incremental: scores_sql.SCORES_AFTER_EACH_WEEK_SQL,
    tracks.asset_daily_distance: tracks_sql.DAILY_DISTANCE_SQL,
    tracks.place_peak_occupancy: tracks_sql.PEAK_OCCUPANCY_SQL,
    tracks.place_visits: tracks_sql.PLACE_VISITS_SQL,
    tracks.position_spikes: tracks_sql.POSITION_SPIKES_SQL,
    traffic.alert_hold_off_sizing: traffic_sql.ALERTS_BY_HOLD_OFF_SQL,
    traffic.congestion_city_ranking: traffic_sql.CONGESTED_PLACES_SQL,
    traffic.congestion_episodes: traffic_sql.EPISODES_SQL,
    traffic.traffic_alerts_backfill: traffic_sql.HISTORY_ALERTS_SQL,
    traffic.traffic_transitions: traffic_sql.TRANSITION_PROBABILITIES_SQL,
    trips.lane_performance: trips_sql.LANES_SQL,
    trips.shipment_trips: trips_sql.TRIPS_SQL,
    uploads.csv_ingest: uploads_sql.TYPED_EXPORT_SQL,
    uploads.csv_schema_inference: uploads_sql.FIELD_TYPES_SQL,
    uploads.csv_validation: uploads_sql.ROWS_BY_OUTCOME_SQL,
    waiting.wait_outliers: waiting_sql.WAIT_OUTLIERS_SQL,
    waiting.wait_windows_backfill: waiting_sql.HISTORY_WAIT_WINDOWS_SQL,
}

TOPIC_JOB_SQL = {
    alerts.traffic_alerts_from_latest: alerts_sql.ALERTS_AFTER_BACKLOG_SQL,
    alerts.traffic_alerts_stream: alerts_sql.LIVE_ALERTS_SQL,
    alerts.traffic_alerts_warm_start: alerts_sql.ALERTS_AFTER_HANDOVER_SQL,
    boards.asset_latest_state_stream: boards_sql.LATEST_STATES_SQL,
    boards.route_ranking_stream: boards_sql.HOURLY_ROUTE_RANKING_SQL,
    boards.serving_asset_scores: boards_sql.SERVED_SCORES_SQL,
    boards.top_delay_reasons_stream: boards_sql.DAILY_REASON_LEADERBOARDS_SQL,
    incidents.alert_delay_join_stream: incidents_sql.DELAYS_AFTER_ALERTS_SQL,
    incidents.critical_assets_stream: incidents_sql.STUCK_ASSETS_SERIES_SQL,
    incidents.stuck_escalation_stream: incidents_sql.ESCALATIONS_SQL,
    intake.topic_archive_stream: intake_sql.ARCHIVED_READINGS_SQL,
    intake.topic_dead_letters: topic_sql.DEAD_LETTERS_SQL,
    intake.topic_decode: topic_sql.RECORDS_SQL,
    intake.topic_dedup_stream: intake_sql.DEDUPLICATED_MESSAGES_SQL,
    intake.topic_health_stream: intake_sql.FEED_HEALTH_SQL,
    jams.jam_nearby_stream: jams_sql.JAM_WARNINGS_SQL,
    monitor.stream_monitor_job: monitor_sql.MONITOR_OUTPUT_SQL,
    scoring.wait_anomaly_stream: scoring_sql.WAIT_ANOMALIES_SQL,
    windows.activity_sessions_stream: windows_sql.SESSIONS_SQL,
    windows.sliding_wait_stream: windows_sql.SLIDING_WAITS_SQL,
    windows.wait_windows_event_time: windows_sql.EVENT_TIME_WAIT_WINDOWS_SQL,
    windows.wait_windows_stream: windows_sql.ARRIVAL_WAIT_WINDOWS_SQL,
}

JOB_SQL = TABLE_JOB_SQL | TOPIC_JOB_SQL
