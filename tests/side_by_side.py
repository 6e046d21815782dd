"""Run jobs under test concurrently, since a single job on small tables leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

MAX_CONCURRENT_JOBS = 5


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[Callable, Future]]:
    """Submit ``run(job)`` for the ``job`` of every selected test that uses the calling fixture."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield {job: pool.submit(run, job) for job in jobs}
    finally:
        pool.shutdown(cancel_futures=True)
