"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from functools import partial
from operator import itemgetter
from pathlib import Path

import pytest

from haulscope.session import overridden
from haulscope.sources.topic import FolderTopic
from haulscope.streaming.job import Feed
from haulscope.streaming.monitor import replay_to_alerts_job
from tests.awkward_fleet import generate_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.expected import JOB_SQL, TOPIC_JOB_SQL
from tests.side_by_side import side_by_side
from tests.tables import GrowingTopic

MESSAGES = sorted(
    generate_edge_case_tables()["telemetry_topic"],
    key=itemgetter("arrived_at", "msg_offset"),
)


def find_split_within_timestamp(start: int) -> int:
    """Return the first index from ``start`` that splits two messages with the same arrival time."""
    arrivals = [message["arrived_at"] for message in MESSAGES]
    return next(
        n for n in range(start, len(arrivals)) if arrivals[n - 1] == arrivals[n]
    )


def delete_last_commits(out_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash after a batch wrote its output."""
    for commits_dir in out_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_interruptions(spark, data_dir, folder, job):
    first_split = find_split_within_timestamp(130)
    second_split = find_split_within_timestamp(500)
    topic = GrowingTopic(folder / job.__name__ / "topic")
    out_dir = folder / job.__name__ / "job"
    feed = Feed(FolderTopic(topic.path, max_files_per_batch=1))

    # Overlap the files' time ranges to simulate concurrent writers.
    topic.send(MESSAGES[first_split:second_split:2])
    topic.send(
        MESSAGES[:first_split][::-1] + MESSAGES[first_split + 1 : second_split : 2]
    )
    job(spark, data_dir, str(out_dir), feed)

    delete_last_commits(out_dir)
    topic.send([])
    topic.send(MESSAGES[second_split::2])
    topic.send(MESSAGES[second_split + 1 :: 2])
    return job(spark, data_dir, str(out_dir), feed)


@pytest.fixture(scope="module")
def interrupted_results(request, spark, awkward_dir, tmp_path_factory):
    run_job = partial(
        run_with_interruptions, spark, awkward_dir, tmp_path_factory.mktemp("recovery")
    )
    with side_by_side(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", TOPIC_JOB_SQL)
def test_results_match_sql_after_batching_and_crash_recovery(
    interrupted_results, awkward_dir, job
):
    assert_matches_sql(interrupted_results[job].result(), JOB_SQL[job], awkward_dir)


def test_replay_consumes_one_file_per_batch_in_order(spark, awkward_dir, tmp_path):
    multi_file_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, multi_file_conf):
        replay_to_alerts_job(spark, awkward_dir, str(tmp_path), max_files_per_batch=1)
    assert len(list(tmp_path.glob("alerts/batch=*"))) == 3

    delete_last_commits(tmp_path)
    resumed_df = replay_to_alerts_job(
        spark, awkward_dir, str(tmp_path), max_files_per_batch=1
    )
    assert_matches_sql(resumed_df, JOB_SQL[replay_to_alerts_job], awkward_dir)
