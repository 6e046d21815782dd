"""Compaction and retention never lose or duplicate rows, and delete only what the same run created."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from haulscope.plans.retention import TieredHistory
from haulscope.sources.batches import BatchTable
from haulscope.sources.files import FileSystemClient, OwnedDirCleaner
from haulscope.sources.topic import FolderTopic
from haulscope.streaming.compaction import compact_table, stream_output_compaction
from haulscope.streaming.compaction_sql import MONITOR_TABLES_SQL
from haulscope.streaming.job import Feed
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.tables import GrowingTopic, make_df
from tests.test_stream_recovery import MESSAGES

FILE_COUNT_COLUMNS = ("files_before", "files_after")
FAILURE_POINTS = [(FileSystemClient, "rename"), (OwnedDirCleaner, "remove_if_own")]

MARCH_DATES = {day: date(2024, 3, day) for day in (1, 2, 3)}
EXPECTED_TIER_ROWS = [
    ("summary", MARCH_DATES[1], "Van_1", 2, 1, 2, 30.0, 1, 4),
    ("summary", MARCH_DATES[2], None, 1, 0, 0, 0.0, 0, 0),
    ("raw", MARCH_DATES[3], "Van_1", 1, 0, 1, 60.0, 0, 0),
    ("raw", None, "Van_1", 1, 1, 1, 70.0, 0, 0),
]


def make_reading(day, utilization, asset="Van_1", **fields):
    event_time = day and datetime(2024, 3, day, tzinfo=UTC)
    return {
        "event_time": event_time,
        "asset_id": asset,
        "asset_utilization": utilization,
        **fields,
    }


def run_with_injected_failure(monkeypatch, failure_point, action):
    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(*failure_point, fail)
        action()


def names(directory, pattern):
    return sorted(path.name for path in directory.glob(pattern))


@pytest.fixture
def table(spark, tmp_path):
    """Return a table of IDs 0 to 15, written in four batches of two files each."""
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(4):
        table.write(
            spark.range(4 * batch_id, 4 * batch_id + 4, numPartitions=2), batch_id
        )
    return table


@pytest.fixture
def history(spark, tmp_path):
    rows = [
        make_reading(1, 10.0, logistics_delay=1, waiting_time=4),
        make_reading(1, 20.0),
    ]
    rows += [
        make_reading(2, None, None),
        make_reading(3, 60.0),
        make_reading(None, 70.0, logistics_delay=1),
    ]
    history = TieredHistory(spark, str(tmp_path))
    history.create_if_absent(make_df(spark, "telemetry", rows))
    return history


def test_cleaner_never_removes_preexisting_directories(spark, tmp_path):
    cleaner = OwnedDirCleaner(spark)
    existing_dir = tmp_path / "old"
    new_dir = tmp_path / "new"
    existing_dir.mkdir()
    with cleaner.creating(str(existing_dir), str(new_dir)):
        new_dir.mkdir()
    for directory in (existing_dir, new_dir, tmp_path):
        cleaner.remove_if_own(str(directory))
    assert names(tmp_path, "*") == ["old"]


def test_compaction_skips_latest_batch(spark, table, tmp_path):
    for _ in range(2):
        table.compact()
        assert (names(tmp_path, "batch=*"), table.file_count()) == (
            ["batch=0-2", "batch=3"],
            3,
        )
    table.write(spark.range(12, 14), 3)
    assert_rows_equal(table.read(), [(n,) for n in range(14)])
    with pytest.raises(ValueError, match="merged"):
        table.read(before=2)


def test_compaction_skips_files_near_target_size(table):
    table.compact(target_bytes=600)
    assert table.file_count() == 8


def test_compaction_reports_but_does_not_delete_directories_from_other_runs(
    spark, table, tmp_path
):
    obsolete_dirs = compact_table(spark, str(tmp_path))
    assert obsolete_dirs == [f"{tmp_path}/batch={n}" for n in range(3)]
    assert all(Path(directory).exists() for directory in obsolete_dirs)
    assert_rows_equal(table.read(), [(n,) for n in range(16)])


@pytest.mark.parametrize("step", FAILURE_POINTS)
def test_interrupted_compaction_preserves_rows(table, monkeypatch, step):
    run_with_injected_failure(monkeypatch, step, table.compact)
    assert_rows_equal(table.read(), [(n,) for n in range(16)])
    table.compact()
    assert_rows_equal(table.read(), [(n,) for n in range(16)])
    assert (table.file_count(), table.obsolete()) == (3, [])


def test_monitor_compaction_reduces_file_count_and_preserves_rows(
    spark, awkward_dir, tmp_path
):
    result_df = stream_output_compaction(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        result_df.drop(*FILE_COUNT_COLUMNS), MONITOR_TABLES_SQL, awkward_dir
    )
    assert all(
        1 <= after < before
        for before, after in collect_sorted_rows(result_df.select(*FILE_COUNT_COLUMNS))
    )
    assert names(tmp_path, "alerts/batch=*") == ["batch=0-8"]


def test_monitor_resumes_after_compaction(spark, awkward_dir, tmp_path):
    topic = GrowingTopic(tmp_path / "topic")
    out_dir = str(tmp_path / "job")
    for messages in (MESSAGES[:300], MESSAGES[300:]):
        topic.send(messages)
        feed = Feed(FolderTopic(topic.path))
        result_df = stream_output_compaction(spark, awkward_dir, out_dir, feed)
    assert_matches_sql(
        result_df.drop(*FILE_COUNT_COLUMNS), MONITOR_TABLES_SQL, awkward_dir
    )


def test_compaction_returns_no_rows_for_empty_topic(spark, empty_dir):
    assert stream_output_compaction(spark, empty_dir).isEmpty()


def test_incremental_and_repeated_expiry_preserves_totals_and_scores(history, tmp_path):
    for day in (2, 3, 3):
        history.expire(MARCH_DATES[day])
    assert_rows_equal(history.tiers(), EXPECTED_TIER_ROWS)
    assert_rows_equal(history.scores(), [("Van_1", 40.0, 2), (None, None, 0)])
    assert names(tmp_path, "readings/day=2*") == ["day=2024-03-03"]


@pytest.mark.parametrize("step", FAILURE_POINTS)
def test_next_run_completes_interrupted_expiry(
    spark, history, tmp_path, monkeypatch, step
):
    run_with_injected_failure(monkeypatch, step, lambda: history.expire(MARCH_DATES[3]))
    next_run = TieredHistory(spark, str(tmp_path))
    next_run.expire(MARCH_DATES[3])
    assert_rows_equal(next_run.tiers(), EXPECTED_TIER_ROWS)
    assert next_run.obsolete() == [
        f"{tmp_path}/readings/day={MARCH_DATES[day]}" for day in (1, 2)
    ]


def test_late_reading_is_merged_into_expired_day_summary(spark, history, tmp_path):
    next_run = TieredHistory(spark, str(tmp_path))
    next_run.expire(MARCH_DATES[3])
    late_df = make_df(spark, "telemetry", [make_reading(1, 5.0)]).withColumn(
        "day", lit(MARCH_DATES[1])
    )
    late_df.write.mode("append").partitionBy("day").parquet(f"{tmp_path}/readings")
    assert next_run.obsolete() == [f"{tmp_path}/readings/day={MARCH_DATES[2]}"]
    next_run.expire(MARCH_DATES[3])
    assert_rows_equal(
        next_run.tiers(),
        [
            ("summary", MARCH_DATES[1], "Van_1", 3, 1, 3, 35.0, 1, 4),
            *EXPECTED_TIER_ROWS[1:],
        ],
    )
