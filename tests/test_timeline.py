"""Test that timelines match a sequential scan of each key's sorted rows for any slice size."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import col

from haulscope.operators.timeline import ASSET_HISTORY, Timeline
from haulscope.session import ROWS_PER_SLICE, overridden
from tests.comparison import assert_rows_equal
from tests.tables import at, make_df


def make_rows():
    """Build rows for three assets: hot (long runs, tied timestamps), small and single-row."""
    rng = Random(7)
    values = [
        v
        for _ in range(60)
        for v in [rng.choice([1, 2, None])] * rng.choice([1, 2, 30])
    ]
    minutes = sorted(rng.choice([50, rng.randrange(400)]) for _ in values)
    hot_asset_rows = [
        ("hot", minute, value) for minute, value in zip(minutes, values, strict=True)
    ]
    small_asset_rows = [("few", minute, 1) for minute in (0, 3, 7)] + [("one", 0, 2)]
    return [
        {
            "reading_id": reading_id,
            "asset_id": asset,
            "event_time": at(minute),
            "waiting_time": value,
        }
        for reading_id, (asset, minute, value) in enumerate(
            hot_asset_rows + small_asset_rows
        )
    ]


ROWS = make_rows()
TRACKS = [list(track) for _, track in groupby(ROWS, lambda row: row["asset_id"])]


@pytest.fixture(
    params=[1, 7, 10**9], ids=["cut at every row", "short slices", "no cut"]
)
def rows(spark, request):
    with overridden(spark, {ROWS_PER_SLICE: str(request.param)}):
        yield make_df(spark, "telemetry", Random(1).sample(ROWS, len(ROWS)))


def test_previous_and_next_match_sequential_scan(rows):
    ids = [[None, *(row["reading_id"] for row in track), None] for track in TRACKS]
    result = ASSET_HISTORY.with_next(
        ASSET_HISTORY.with_previous(rows, "reading_id"), "reading_id"
    )
    assert_rows_equal(
        result.select("previous_reading_id", "reading_id", "next_reading_id"),
        [
            triple
            for track in ids
            for triple in zip(track, track[1:], track[2:], strict=False)
        ],
    )


@pytest.mark.parametrize("key", [("asset_id",), ()], ids=["per asset", "whole table"])
def test_running_aggregates_match_sequential_scan(rows, key):
    tracks = (
        TRACKS
        if key
        else [sorted(ROWS, key=lambda r: (r["event_time"], r["reading_id"]))]
    )
    expected = []
    for track in tracks:
        values = [row["waiting_time"] or 0 for row in track]
        ids = [row["reading_id"] for row in track]
        running_max = [value or None for value in accumulate(values, max)]
        expected += zip(ids, accumulate(values), running_max, strict=True)

    value = col("waiting_time")
    result = Timeline(key, ASSET_HISTORY.order).with_running(
        rows, {"sum": value}, {"max": value}
    )
    assert_rows_equal(result.select("reading_id", "sum", "max"), expected)


@pytest.mark.parametrize("max_gap", [None, 180])
def test_runs_match_sequential_scan(rows, max_gap):
    def is_same_run(previous_row, current_row):
        gap = (current_row["event_time"] - previous_row["event_time"]).total_seconds()
        return previous_row["waiting_time"] == current_row["waiting_time"] and gap <= (
            max_gap or gap
        )

    expected = []
    for track in TRACKS:
        ids = [None, *(row["reading_id"] for row in track), None]
        starts = [
            n
            for n in range(len(track))
            if n == 0 or not is_same_run(track[n - 1], track[n])
        ]
        for start, end in zip(starts, [*starts[1:], len(track)], strict=True):
            ids_in_run = ids[start + 1 : end + 1]
            first_row = track[start]
            if first_row["waiting_time"] is not None:
                boundary_ids = (ids[start], ids_in_run[0], ids_in_run[-1], ids[end + 1])
                totals = (len(ids_in_run), sum(ids_in_run))
                expected.append(
                    (
                        first_row["asset_id"],
                        first_row["waiting_time"],
                        *totals,
                        *boundary_ids,
                        max(ids_in_run),
                    )
                )

    boundary_columns = dict.fromkeys(
        ["before", "first", "last", "after"], ["reading_id"]
    )
    aggregations = {
        "sums": {"sum": col("reading_id")},
        "maxima": {"max": col("reading_id")},
    }
    result = ASSET_HISTORY.runs(
        rows,
        "waiting_time",
        max_gap_seconds=max_gap,
        **boundary_columns,
        **aggregations
    )
    assert_rows_equal(result, expected)
