"""Test each job with an exact result against reference SQL on sample, edge-case and empty data."""

import pytest

from tests.comparison import assert_matches_sql, run_sql
from tests.expected import JOB_SQL
from tests.side_by_side import side_by_side


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    with side_by_side(request, lambda job: job(spark, data_dir).toArrow()) as futures:
        yield futures


@pytest.mark.parametrize("job", JOB_SQL)
def test_job_matches_reference_sql(results, data_dir, job):
    assert_matches_sql(results[job].result(), JOB_SQL[job], data_dir)


@pytest.mark.parametrize("job", JOB_SQL)
def test_reference_sql_returns_rows_on_edge_case_tables(awkward_dir, job):
    assert run_sql(JOB_SQL[job], awkward_dir).num_rows > 0
