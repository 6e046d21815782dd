"""Test batch job logic on hand-built rows, and the output written by first runs and reruns."""

import json
import logging

import pytest
from pyspark.errors import AnalysisException

from haulscope.operators.gazetteer import Gazetteer
from haulscope.plans import delays, history, routes, scores, traffic, waiting
from haulscope.plans.geocoding import GeocodeCache, replies_to_cache_entries
from haulscope.plans.geocoding_sql import GEOCODE_CACHE_SQL
from haulscope.plans.history_sql import MERGED_HISTORY_SQL
from haulscope.plans.master import master_rebuild_job
from haulscope.plans.readings import load_history
from haulscope.plans.refine import run_refine
from haulscope.plans.relief import find_relief
from haulscope.plans.relief_sql import NEAREST_RELIEF_SQL
from haulscope.plans.replay import run_replay
from haulscope.plans.report import REPORT_FILE, run_report
from haulscope.plans.scores_sql import ASSET_SCORES_SQL
from haulscope.plans.uploads import validate_upload
from haulscope.schemas import READING_HEADERS
from haulscope.sources.files import FileSystemClient
from haulscope.sources.tables import load
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.tables import (
    HEADER,
    STUCK_READING_FIELDS,
    at,
    make_export_lines,
    make_df,
    make_message,
    write_tables,
)

VALID_LINE = "2024-03-04 08:00:00,Van_1,45.0,1.0,Loading,Clear,12,50.0,1,Storm"


@pytest.fixture
def gazetteer(spark):
    return Gazetteer(
        make_df(spark, "places", [{"plat": 45.0, "plon": 1.0, "city": "Alba"}])
    )


def test_scores_round_half_up_and_keep_assets_with_null_utilization(spark):
    rows = [
        {"asset_id": "a", "asset_utilization": float(n == 0), "logistics_delay": n}
        for n in range(8)
    ]
    result_df = scores.score_assets(
        make_df(spark, "telemetry", [{"asset_id": "b"}, *rows, {}])
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (None, None, 0),
        ("a", 0.13, 1),
        ("b", None, 0),
    ]


def test_top_five_delay_reasons_break_ties_by_code_point(spark):
    reasons = ["z", "z", "é", "b", "a", "B", "", "None", "None", "None", None]
    rows = [
        {"logistics_delay": 1, "logistics_delay_reason": reason} for reason in reasons
    ]
    result_df = delays.rank_delay_reasons(make_df(spark, "telemetry", rows))
    assert_rows_equal(result_df, [("z", 2), ("", 1), ("B", 1), ("a", 1), ("b", 1)])


def test_alerts_fire_only_on_state_transitions(spark):
    rows = [
        {
            "asset_id": "a",
            "event_time": at(minute),
            **(STUCK_READING_FIELDS if state == "C" else {}),
        }
        for minute, state in enumerate("NCCNNC")
    ]
    transitions_df = traffic.find_alert_transitions(
        make_df(spark, "telemetry", rows[::-1])
    )
    assert_rows_equal(
        transitions_df.select("event_time", "critical"),
        [(at(1), True), (at(3), False), (at(5), True)],
    )


def test_refine_rerun_overwrites_previous_output(spark, tmp_path, gazetteer, caplog):
    raw_path = tmp_path / "export.csv"
    out_dir = str(tmp_path / "refined")
    raw_path.write_text(f"{HEADER}\n{VALID_LINE.replace('Van_1', 'Old_9')}\n")
    run_refine(spark, str(raw_path), gazetteer, out_dir)
    raw_path.write_text(f"{HEADER}\r\n{VALID_LINE}\r\n\r\n{VALID_LINE}\r\n")
    with caplog.at_level(logging.INFO, "haulscope"):
        assert run_refine(spark, str(raw_path), gazetteer, out_dir).rows_read == 2

    assert "Read 2 rows" in caplog.text
    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/asset_scores"), [("Van_1", 50.0, 2)]
    )
    assert_rows_equal(spark.read.parquet(f"{out_dir}/top_delays"), [("Storm", 2)])
    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/route_rankings"), [("Alba", 12.0, 1)]
    )


def test_failed_refine_logs_cause_and_raises(spark, tmp_path, gazetteer, caplog):
    with pytest.raises(AnalysisException):
        run_refine(
            spark, str(tmp_path / "absent"), gazetteer, str(tmp_path / "refined")
        )
    assert "failed" in caplog.text and "PATH_NOT_FOUND" in caplog.text
    assert not (tmp_path / "refined").exists()


def test_report_lists_missing_tables_and_does_not_truncate_values(spark, tmp_path):
    long_reason = "渋滞 " + "very long " * 40 + "note"
    data_dir = write_tables(
        tmp_path / "data",
        telemetry=[{"logistics_delay": 1, "logistics_delay_reason": long_reason}],
    )
    delays.top_delay_reasons(spark, data_dir, str(tmp_path))

    report = run_report(spark, str(tmp_path))
    assert_rows_equal(report.rows, [("top_delays", 1, long_reason, None, 1, None)])
    assert long_reason in report.text
    assert f"Error: Data at {tmp_path}/asset_scores not found." in report.text
    assert f"Error: Data at {tmp_path}/route_rankings not found." in report.text
    assert (tmp_path / REPORT_FILE).read_text(encoding="utf-8") == report.text


def test_report_continues_after_empty_and_unreadable_tables(spark, tmp_path):
    scores.asset_scores(
        spark, write_tables(tmp_path / "data", telemetry=[{}]), str(tmp_path)
    )
    for table in ("top_delays", "route_rankings"):
        (tmp_path / table).mkdir()
    # Simulate a corrupt Parquet file.
    (tmp_path / "route_rankings/part-0.parquet").write_bytes(b"PAR1 and then nothing")

    report = run_report(spark, str(tmp_path))
    assert report.text.count("not found.") == 2 and report.rows.count() == 1
    assert_rows_equal(
        report.audit(),
        [
            ("asset_scores", "ok", 1, 1),
            ("top_delays", "empty", None, 0),
            ("route_rankings", "unreadable", None, 0),
        ],
    )


def test_invalid_lines_are_quarantined_unchanged(spark, tmp_path):
    invalid_lines = {
        "short_row": " just, three ,fields",
        "long_row": f"{VALID_LINE},",
        "no_asset": VALID_LINE.replace("Van_1", '""'),
        "bad_time": VALID_LINE.replace("03-04", "02-30"),
        "bad_number": VALID_LINE.replace("12", '"14,5"'),
    }
    lines_df = make_df(
        spark,
        "telemetry_csv",
        make_export_lines(day=[*invalid_lines.values(), "", VALID_LINE]),
    )
    assert_rows_equal(
        validate_upload(lines_df, str(tmp_path)), [("day.csv", 6, 1, 1, 1, 1, 1, 1)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [
            ("day.csv", line_no, line, reason)
            for line_no, (reason, line) in enumerate(invalid_lines.items(), 2)
        ],
    )
    valid_df = spark.read.parquet(f"{tmp_path}/good_rows")
    assert_rows_equal(
        valid_df.select("line_no", "event_time", "waiting_time"), [(8, at(0), 12.0)]
    )


def test_valid_row_and_quarantine_writes_do_not_interfere(spark, tmp_path):
    quoted_line = VALID_LINE.replace("Storm", '"Storm, hail"')
    lines_df = make_df(
        spark, "telemetry_csv", make_export_lines(day=[quoted_line] * 20_000)
    )
    assert_rows_equal(
        validate_upload(lines_df, str(tmp_path)),
        [("day.csv", 20_000, 0, 0, 0, 0, 0, 20_000)],
    )


def test_replay_preserves_raw_values_and_resets_topic(spark, tmp_path, caplog):
    run_replay(
        make_df(spark, "telemetry_csv", make_export_lines(old=[VALID_LINE] * 5)),
        str(tmp_path),
    )
    lines = make_export_lines(new=['soon, Kühl ,"a,""b"" \\ 🚧",', f"{VALID_LINE},,x"])
    messages_df = run_replay(make_df(spark, "telemetry_csv", lines), str(tmp_path))
    short_row, long_row = messages_df.orderBy("msg_offset").collect()

    expected_values = ["soon", " Kühl ", 'a,"b" \\ 🚧', "", *[None] * 6]
    assert json.loads(short_row.payload) == dict(
        zip(READING_HEADERS, expected_values, strict=True)
    )
    assert json.loads(long_row.payload)["null"] == ["", "x"]
    assert (short_row.event_time_ms, long_row.event_time_ms) == (
        None,
        at(0).timestamp() * 1000,
    )
    assert "1 rows have no readable time" in caplog.text


def test_window_backfill_overwrites_only_affected_days(spark, tmp_path):
    def run_backfill(dir_name, waits_by_minute):
        rows = [
            {"asset_id": "a", "event_time": at(m), "waiting_time": w}
            for m, w in waits_by_minute.items()
        ]
        data_dir = write_tables(tmp_path / dir_name, telemetry=rows)
        return waiting.wait_windows_backfill(spark, data_dir, str(tmp_path / "out"))

    last_minute_of_day = 16 * 60 - 1
    run_backfill("both days", {0: 1, last_minute_of_day: 2, last_minute_of_day + 1: 3})
    assert_rows_equal(
        run_backfill("first day", {7: 9}).select("avg_wait"), [(9.0,), (3.0,)]
    )


def test_deduplicate_is_idempotent(spark, awkward_dir):
    deduped_df = history.deduplicate(load_history(spark, awkward_dir)).drop(
        "copies", "conflicting"
    )
    assert_rows_equal(
        history.deduplicate(deduped_df),
        [(*row, 1, False) for row in collect_sorted_rows(deduped_df)],
    )


def test_upsert_can_be_retried_after_partial_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table = history.HistoryTable(spark, str(tmp_path))
    table.create_if_absent(load_history(spark, awkward_dir))
    write_partitions = history.write_partitions

    def fail_after_partial_write(df, path, *partition_cols):
        write_partitions(df.filter("action = 'inserted'"), path, *partition_cols)
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(history, "write_partitions", fail_after_partial_write)
        table.merge(load(spark, awkward_dir, "telemetry_csv"))

    for _ in range(2):
        merged_df = history.csv_history_upsert(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(merged_df, MERGED_HISTORY_SQL, awkward_dir)


def test_upsert_preserves_other_partitions_and_quarantines_rows_with_missing_keys(
    spark, tmp_path
):
    existing_rows = [
        {"asset_id": "Van_1", "event_time": at(minute)} for minute in (0, 0, 2000)
    ]
    table = history.HistoryTable(spark, str(tmp_path))
    table.create_if_absent(make_df(spark, "telemetry", existing_rows))
    other_partition_files = sorted((tmp_path / "history/day=2024-03-05").iterdir())

    for wait in ("12", "13"):
        table.merge(
            make_df(
                spark,
                "telemetry_csv",
                make_export_lines(day=[VALID_LINE.replace("12", wait), ",Van_1"]),
            )
        )
    assert_rows_equal(
        table.read().select("action", "waiting_time"),
        [("updated", 13.0), ("kept", None)],
    )
    assert (
        sorted((tmp_path / "history/day=2024-03-05").iterdir()) == other_partition_files
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/uploads/*/quarantine").select("raw_line"),
        [(",Van_1",)] * 2,
    )


def test_incremental_scores_are_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        scores.asset_scores_incremental(spark, awkward_dir, str(tmp_path))
    weekly_scores = scores.WeeklyScores(spark, str(tmp_path))
    assert_matches_sql(weekly_scores.current(), ASSET_SCORES_SQL, awkward_dir)


def test_incremental_scores_update_one_week_without_reprocessing_others(
    spark, tmp_path
):
    def make_reading(day, utilization, delay=0):
        values = {"asset_utilization": utilization, "logistics_delay": delay}
        return {"asset_id": "a", "event_time": at(day * 24 * 60), **values}

    def run_incremental(dir_name, rows, **kwargs):
        data_dir = write_tables(tmp_path / dir_name, telemetry=rows)
        return scores.asset_scores_incremental(
            spark, data_dir, str(tmp_path / "out"), **kwargs
        )

    run_incremental(
        "monday",
        [make_reading(-7, 10.0), make_reading(0, 20.0), make_reading(0, float("nan"))],
    )
    rows = [make_reading(-7, 999.0), make_reading(0, 20.0), make_reading(3, 90.0, 1)]
    result_df = run_incremental("later", rows, since=at(9))
    weeks = at(-7 * 24 * 60).date(), at(0).date()
    assert_rows_equal(
        result_df, [(weeks[0], "a", 1, 10.0, 0), (weeks[1], "a", 3, 40.0, 1)]
    )
    assert_rows_equal(
        scores.WeeklyScores(spark, str(tmp_path / "out")).current(), [("a", 40.0, 1)]
    )


def test_master_rebuild_deduplicates_by_source_priority_and_quarantines_missing_keys(
    spark, tmp_path
):
    existing_rows = [
        {"asset_id": "Van_1", "event_time": at(n), "waiting_time": 1} for n in (0, 1)
    ]
    tables = {
        "telemetry": existing_rows,
        "telemetry_csv": make_export_lines(
            day=[VALID_LINE.replace("12", "11"), VALID_LINE]
        ),
        "telemetry_topic": [
            make_message(1),
            make_message(2, Waiting_Time="nan"),
            make_message(2),
            make_message(3, ""),
        ],
    }
    result_df = master_rebuild_job(
        spark, write_tables(tmp_path / "data", **tables), str(tmp_path)
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/master_history").select(
            "source", "waiting_time"
        ),
        [("upload", 12.0), ("history", 1.0), ("topic", None)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").select("event_time"), [(at(3),)]
    )
    superseded_df = result_df.filter("result = 'superseded'").select("label", "total")
    assert_rows_equal(superseded_df, [("upload", 1), ("history", 1), ("topic", 2)])


def test_cache_merge_can_be_retried_after_partial_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    entries_df = replies_to_cache_entries(load(spark, awkward_dir, "geocoder_replies"))
    cache = GeocodeCache(spark, str(tmp_path))
    with monkeypatch.context() as patched, pytest.raises(AttributeError):
        patched.delattr(FileSystemClient, "write_text")
        cache.merge(entries_df)
    cache.merge(entries_df)
    assert_matches_sql(cache.read(), GEOCODE_CACHE_SQL, awkward_dir)


def test_cache_merge_handles_overlapping_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    entries_df = replies_to_cache_entries(load(spark, awkward_dir, "geocoder_replies"))
    cache = GeocodeCache(spark, str(tmp_path))
    for predicate in ("request_id >= 90", "request_id < 120", "request_id >= 90"):
        cache.merge(entries_df.filter(predicate))
    assert_matches_sql(cache.read(), GEOCODE_CACHE_SQL, awkward_dir)


def test_uncached_positions_are_listed_for_lookup(spark, tmp_path):
    cached, uncached, invalid = (
        {"latitude": lat, "longitude": 1.0} for lat in (1.0, 2.0, 91.0)
    )
    response = {
        "requested_at": at(0),
        "http_status": 200,
        "reply_body": '{"address": {"town": "Brill"}}',
    }
    tables = {
        "telemetry": [cached, uncached, uncached, invalid],
        "geocoder_replies": [response | cached],
    }
    routes.route_ranking_cached(
        spark, write_tables(tmp_path / "data", **tables), str(tmp_path)
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/positions_to_look_up"), [(2.0, 1.0, 2)]
    )


def test_relief_search_matches_sql_with_smaller_grid_cells(spark, awkward_dir):
    relief_df = find_relief(load_history(spark, awkward_dir), few_witnesses=4)
    assert_matches_sql(relief_df, NEAREST_RELIEF_SQL, awkward_dir)
