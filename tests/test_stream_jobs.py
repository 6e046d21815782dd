"""Test streaming job logic and persisted output using handcrafted messages."""

import logging
import re
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from haulscope.sources.topic import FolderTopic, KafkaTopic, from_kafka
from haulscope.streaming import alerts, incidents, intake, jams, monitor, windows
from haulscope.streaming.job import Feed, StreamJob
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.tables import (
    STUCK_READING_FIELDS,
    STUCK_PAYLOAD_FIELDS,
    GrowingTopic,
    at,
    make_message,
    format_tracker_timestamp,
    write_tables,
)


class StreamHarness:
    """Test topic and output directory. :meth:`run` publishes messages and runs a job on them."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.data_dir = write_tables(base_dir / "data")
        self.topic = GrowingTopic(base_dir / "topic")
        self.out_dir = str(base_dir / "job")

    def run(self, job, messages=(), feed=None, **job_kwargs):
        if messages:
            self.topic.send(messages)
        feed = feed or Feed(FolderTopic(self.topic.path))
        return job(self.spark, self.data_dir, self.out_dir, feed, **job_kwargs)

    def stored(self, table):
        return self.spark.read.parquet(f"{self.out_dir}/{table}")

    def rows_in_state(self, query):
        return (
            self.spark.read.format("statestore")
            .load(f"{self.out_dir}/checkpoints/{query}")
            .count()
        )


@pytest.fixture
def stage(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_stuck_message(minute, asset="Van_1", **fields):
    return make_message(minute, asset, **STUCK_PAYLOAD_FIELDS, **fields)


def end_ms(minute):
    return int(at(minute).timestamp() * 1000)


def read_reported_assets(stage):
    """Return the asset ID of each report line in a running monitor's committed batches."""
    out_dir, report_files = Path(stage.out_dir), []
    for kind, query in (("alert", "alerts"), ("window", "wait_windows")):
        for commit in out_dir.glob(f"checkpoints/{query}/commits/[0-9]*"):
            report_files += out_dir.glob(
                f"report_lines/kind={kind}/batch={commit.name}/*.txt"
            )
    return re.findall(r"Van_\d", "".join(file.read_text() for file in report_files))


def test_monitor_writes_alerts_windows_report_lines_and_dead_letters(stage):
    wait_messages = [
        make_message(0, "Van_2", Waiting_Time=str(int(n == 0))) for n in range(8)
    ]
    truncated_message = {"arrived_at": at(1), "payload": "{cut"}
    stage.run(
        monitor.stream_monitor_job,
        [*wait_messages, truncated_message, make_stuck_message(5, Waiting_Time="10")],
    )
    result = stage.run(
        monitor.stream_monitor_job,
        [make_stuck_message(6, Waiting_Time="14"), make_message(7), make_message(8)],
    )

    expected_lines = [
        ("CRITICAL ALERT: Asset Van_1 is stuck in Heavy Traffic while In Transit!",),
        ("INFO: Asset Van_1 traffic has cleared.",),
        (f"WINDOW REPORT: Asset=Van_2 | AvgWait=0.12 | Time={end_ms(5)}",),
        (f"WINDOW REPORT: Asset=Van_1 | AvgWait=12.0 | Time={end_ms(10)}",),
    ]
    assert_rows_equal(result.select("report_line"), expected_lines)
    assert_rows_equal(
        stage.spark.read.text(f"{stage.out_dir}/report_lines").select("value"),
        expected_lines,
    )
    assert (stage.stored("alerts").count(), stage.stored("wait_windows").count()) == (
        2,
        2,
    )
    assert_rows_equal(
        stage.stored("dead_letters").select("payload", "reason"), [("{cut", "bad_json")]
    )
    assert_rows_equal(
        stage.run(monitor.stream_monitor_job).select("report_line"), expected_lines
    )


def test_empty_topic_produces_empty_output(stage):
    assert stage.run(monitor.stream_monitor_job).isEmpty()


def test_batch_limit_drops_no_records_when_files_overlap_in_time(stage):
    for start_minute in range(4):
        stage.topic.send(
            [
                make_stuck_message(minute, Waiting_Time="4")
                for minute in range(start_minute, 20, 4)
            ]
        )
    stage.run(monitor.stream_monitor_job, feed=Feed(FolderTopic(stage.topic.path, 1)))
    assert_rows_equal(stage.stored("alerts").select("event_time"), [(at(0),)])
    assert_rows_equal(stage.stored("wait_windows").select("n"), [(5,)] * 4)
    assert stage.stored("wait_windows").select("batch").distinct().count() > 2


@pytest.mark.parametrize(
    "job", [alerts.traffic_alerts_stream, windows.wait_windows_stream]
)
def test_out_of_order_arrival_after_restart_fails_before_writing(stage, job):
    stage.run(
        job,
        [
            make_stuck_message(30, Waiting_Time="4"),
            make_stuck_message(40, Waiting_Time="4"),
        ],
    )
    output_files = set(Path(stage.out_dir).glob("*/batch=*/*.parquet"))
    with pytest.raises(StreamingQueryException, match="out of arrival order"):
        stage.run(
            job, [make_message(1, Waiting_Time="4"), make_message(50, Waiting_Time="4")]
        )
    assert (
        output_files
        and set(Path(stage.out_dir).glob("*/batch=*/*.parquet")) == output_files
    )


def test_batch_limit_cannot_be_added_on_restart(stage):
    stage.run(intake.topic_decode, [make_message(0)])
    with pytest.raises(ValueError, match="first start"):
        stage.run(intake.topic_decode, feed=Feed(FolderTopic(stage.topic.path, 1)))


def test_kafka_partitions_are_merged_by_record_time(stage):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"

    class FakeKafkaTopic(KafkaTopic):
        def stream(self, spark):
            return from_kafka(spark.readStream.schema(schema).parquet(stage.topic.path))

    def publish_and_run(*records):
        rows = [
            (partition, offset, msg["arrived_at"], msg["payload"].encode())
            for partition, offset, msg in records
        ]
        stage.spark.createDataFrame(rows, schema).write.mode("append").parquet(
            stage.topic.path
        )
        topic = FakeKafkaTopic("", "", max_messages_per_batch=1)
        return stage.run(alerts.traffic_alerts_stream, feed=Feed(topic))

    publish_and_run((0, 1000, make_stuck_message(1)), (1, 5, make_message(3)))
    alerts_with_late_record = publish_and_run(
        (0, 1001, make_stuck_message(2, "Van_2"))
    ).select("event_time", "alert_type")
    assert_rows_equal(
        alerts_with_late_record,
        [(at(1), "CRITICAL"), (at(3), "INFO"), (at(2), "CRITICAL")],
    )


def test_topic_health_zero_fills_idle_windows_across_restart(stage):
    truncated_message = {"arrived_at": at(1), "payload": "{cut"}
    late, early = (
        make_message(11, Timestamp=format_tracker_timestamp(at(minute)))
        for minute in (0, 30)
    )
    stage.run(
        intake.topic_health_stream,
        [truncated_message, make_message(2, Timestamp=""), late, early],
    )
    assert_rows_equal(
        stage.run(intake.topic_health_stream, [make_message(26)]),
        [
            (at(5), 2, 1, 1, 0, 0, None),
            (at(15), 2, 0, 0, 1, 1, 660.0),
            (at(30), 1, 0, 0, 0, 0, 0.0),
            *((at(minute), 0, 0, 0, 0, 0, None) for minute in (10, 20, 25)),
        ],
    )


def test_nearby_assets_are_warned_until_jam_clears_or_expires(stage):
    def make_transit_message(minute, latitude):
        position = {"Latitude": str(latitude), "Longitude": "1"}
        return make_message(minute, "Van_9", Shipment_Status="In Transit", **position)

    def make_jam_message(asset, latitude):
        return make_stuck_message(0, asset, Latitude=str(latitude), Longitude="1")

    stage.run(
        jams.jam_nearby_stream,
        [
            make_jam_message("a", 1),
            make_jam_message("b", 1.1),
            make_transit_message(0, 1),
            make_transit_message(1, 1),
        ],
    )
    later_messages = [
        make_message(2, "a"),
        make_transit_message(2, 1),
        make_transit_message(3, 2),
        make_transit_message(30, 1.1),
        make_transit_message(31, 1.1),
    ]
    warnings = stage.run(jams.jam_nearby_stream, later_messages)
    assert_rows_equal(
        warnings.selectExpr("msg_offset", "jam_asset_id", "round(distance_km)"),
        [(4, "a", 0.0), (6, "b", 11.0), (8, "b", 0.0)],
    )
    job = StreamJob(stage.spark, stage.data_dir, stage.out_dir, Feed())
    assert job.snapshot("state/active_jams", "msg_offset bigint").read().isEmpty()


def test_backlog_is_skipped_on_first_start_only(stage):
    stage.run(
        alerts.traffic_alerts_from_latest,
        [make_stuck_message(1), make_stuck_message(10)],
        start_at=at(10),
    )
    result = stage.run(
        alerts.traffic_alerts_from_latest, [make_message(20)], start_at=at(99)
    )
    assert_rows_equal(
        result.select("event_time", "alert_type"),
        [(at(10), "CRITICAL"), (at(20), "INFO")],
    )


def test_state_is_initialized_from_history_on_first_start_only(stage, tmp_path):
    write_tables(
        tmp_path / "data",
        telemetry=[{"asset_id": "Van_1", "event_time": at(-1), **STUCK_READING_FIELDS}],
    )
    stage.run(
        alerts.traffic_alerts_warm_start,
        [make_stuck_message(1), make_message(2)],
        start_at=at(0),
    )
    result = stage.run(
        alerts.traffic_alerts_warm_start,
        [make_message(3), make_stuck_message(4)],
        start_at=at(0),
    )
    assert_rows_equal(
        result.select("event_time", "alert_type"),
        [(at(2), "INFO"), (at(4), "CRITICAL")],
    )


def test_early_late_and_untimed_records_are_quarantined_without_affecting_others(
    stage, caplog
):
    def make_timed_message(arrival_minute, event_minute):
        return make_message(
            arrival_minute,
            Timestamp=format_tracker_timestamp(at(event_minute)),
            Waiting_Time="4",
        )

    stage.run(
        windows.wait_windows_event_time,
        [
            make_timed_message(0, 0),
            make_timed_message(59, 600),
            make_timed_message(60, 70),
        ],
    )
    with caplog.at_level(logging.INFO, "haulscope"):
        later_messages = [
            make_timed_message(60, 50),
            make_timed_message(61, 50),
            make_message(62, Timestamp=""),
        ]
        result = stage.run(windows.wait_windows_event_time, later_messages)

    assert_rows_equal(
        result.select("window_end_ms", "n"), [(end_ms(m), 1) for m in (5, 55, 75)]
    )
    assert_rows_equal(
        stage.stored("set_aside").select("reason"),
        [("early",), ("late",), ("untimed",)],
    )
    assert "{'early': 1, 'late': 1, 'untimed': 1}" in caplog.text
    assert stage.rows_in_state("wait_windows") == 2


def test_gap_of_exactly_thirty_minutes_continues_session_across_restart(stage):
    stage.run(
        windows.activity_sessions_stream,
        [make_message(-1, "gone"), make_message(0), make_message(30, "other")],
    )
    result = stage.run(windows.activity_sessions_stream, [make_message(30)])
    assert_rows_equal(
        result.select("asset_id", "records", "went_silent"),
        [("gone", 1, True), ("Van_1", 2, False), ("other", 1, False)],
    )
    assert stage.rows_in_state("sessions") == 2


def test_deduplication_state_expires_after_ten_minutes(stage):
    duplicates = [
        make_message(0) | {"arrived_at": at(minute)} for minute in (0, 10, 20, 31)
    ]
    result = stage.run(intake.topic_dedup_stream, [make_message(-5), *duplicates])
    assert_rows_equal(
        result.select("arrived_at", "resends"), [(at(-5), 0), (at(0), 2), (at(31), 0)]
    )
    assert stage.rows_in_state("kept_messages") == 1


def test_idle_stuck_asset_escalates_when_another_asset_advances_stream_time(stage):
    job = incidents.stuck_escalation_stream
    assert stage.run(
        job,
        [
            make_stuck_message(0),
            make_stuck_message(0, "Van_2"),
            make_stuck_message(15),
            make_message(15, "Van_2"),
        ],
    ).isEmpty()
    assert_rows_equal(
        stage.run(job, [make_message(16, "Van_3")]), [(1, "Van_1", at(0), at(15), 2)]
    )


def test_alert_joins_delay_reports_within_thirty_minutes(stage):
    def make_delay_message(minute, reason):
        return make_stuck_message(
            minute, Logistics_Delay="1", Logistics_Delay_Reason=reason
        )

    stage.run(
        incidents.alert_delay_join_stream,
        [
            make_stuck_message(0),
            make_delay_message(0, "same instant"),
            make_delay_message(2, "Storm"),
        ],
    )
    result = stage.run(
        incidents.alert_delay_join_stream,
        [make_delay_message(30, "last"), make_delay_message(31, "too late")],
    )
    assert_rows_equal(result, [(1, "Van_1", 2, 3, "Storm", 120.0)])
    job = StreamJob(stage.spark, stage.data_dir, stage.out_dir, Feed())
    assert job.snapshot("state/alert_outcomes", "msg_offset bigint").read().isEmpty()


def test_archive_partitions_by_day_and_quarantines_untimed_records(stage):
    late = make_message(1, Timestamp=format_tracker_timestamp(at(-24 * 60)))
    stage.run(
        intake.topic_archive_stream,
        [make_message(0), late, make_message(2, Timestamp="soon")],
    )
    days = [(at(-24 * 60).date(),), (at(0).date(),)]
    assert_rows_equal(stage.stored("archive").select("day"), days)
    assert_rows_equal(stage.stored("untimed").select("msg_offset"), [(3,)])


def test_processing_time_window_closes_while_topic_is_idle(stage):
    stage.topic.send(
        [make_message(0, Waiting_Time="3"), make_message(500, Waiting_Time="4")]
    )
    started_ms = time.time() * 1000
    feed = Feed(
        FolderTopic(stage.topic.path), interval="500 milliseconds", run_seconds=0.1
    )
    with StreamJob(stage.spark, stage.data_dir, stage.out_dir, feed) as job:
        reports = windows.start_processing_time_reports(job, window_seconds=2)
        while (
            not (closed_windows := collect_sorted_rows(reports.read()))
            and time.time() * 1000 < started_ms + 120_000
        ):
            time.sleep(0.5)

    [(asset, window_end_ms, avg_wait, n)] = closed_windows
    assert (asset, avg_wait, n) == ("Van_1", 3.5, 2)
    assert started_ms < window_end_ms <= time.time() * 1000
    assert_rows_equal(reports.read(), closed_windows)


def test_live_monitor_resumes_after_backlog_and_reports_while_idle(stage):
    stage.run(
        monitor.stream_monitor_live_job,
        [make_stuck_message(0, Waiting_Time="3")],
        window_seconds=2,
    )
    stage.topic.send([make_stuck_message(1, "Van_2", Waiting_Time="5")])
    feed = Feed(
        FolderTopic(stage.topic.path), interval="500 milliseconds", run_seconds=0.1
    )
    deadline = time.time() + 120
    with StreamJob(stage.spark, stage.data_dir, stage.out_dir, feed) as job:
        tables = monitor.start_monitor(job, clock_seconds=2)
        while time.time() < deadline and read_reported_assets(stage).count("Van_2") < 2:
            time.sleep(0.5)
        assert read_reported_assets(stage).count("Van_2") == 2
    for table in tables:
        assert_rows_equal(table.read().select("asset_id"), [("Van_1",), ("Van_2",)])


def test_interrupt_flushes_open_windows(stage, monkeypatch):
    def drain_and_interrupt(job):
        for query in job.spark.streams.active:
            query.processAllAvailable()
        raise KeyboardInterrupt

    monkeypatch.setattr(StreamJob, "_wait", drain_and_interrupt)
    live_feed = Feed(FolderTopic(stage.topic.path), interval="100 milliseconds")
    result = stage.run(
        windows.wait_windows_stream, [make_message(0, Waiting_Time="3")], live_feed
    )
    assert_rows_equal(result, [("Van_1", end_ms(5), 3.0, 1)])


def test_processing_time_job_counts_all_waits_in_backlog(spark, awkward_dir):
    def count_waits_per_asset(job):
        return collect_sorted_rows(job(spark, awkward_dir).groupBy("asset_id").sum("n"))

    assert count_waits_per_asset(
        windows.wait_windows_wall_clock
    ) == count_waits_per_asset(windows.wait_windows_stream)


def test_query_failure_stops_all_job_queries(stage):
    def fail_batch(batch_df, batch_id):
        raise OSError("the disk is full")

    stage.topic.send([make_message(0)])
    feed = Feed(FolderTopic(stage.topic.path), interval="1 second")
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        with StreamJob(stage.spark, stage.data_dir, stage.out_dir, feed) as job:
            job.append(job.records(), "healthy")
            job.each_batch(job.records(), "failing", fail_batch)
    assert not stage.spark.streams.active
