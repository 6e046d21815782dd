"""Jobs return the same rows when no lookup table is small enough to be broadcast."""

import pytest

from haulscope.plans import refine, routes, tracks, trips, waiting
from haulscope.session import MAX_BROADCAST_BYTES, overridden
from haulscope.streaming import boards, scoring
from tests.comparison import assert_matches_sql
from tests.expected import JOB_SQL
from tests.side_by_side import side_by_side

NO_BROADCAST_CONF = {
    MAX_BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def shuffled_results(request, spark, awkward_dir):
    with (
        overridden(spark, NO_BROADCAST_CONF),
        side_by_side(request, lambda job: job(spark, awkward_dir).toArrow()) as futures,
    ):
        yield futures


@pytest.mark.parametrize(
    "job",
    [
        boards.route_ranking_stream,
        refine.batch_refine_job,
        routes.route_ranking_cached,
        scoring.wait_anomaly_stream,
        tracks.place_visits,
        trips.shipment_trips,
        waiting.wait_outliers,
    ],
)
def test_salted_join_fallback_matches_reference_sql(shuffled_results, awkward_dir, job):
    assert_matches_sql(shuffled_results[job].result(), JOB_SQL[job], awkward_dir)
