"""Test nearest neighbour search against a brute-force reference implementation."""

import numpy as np
import pytest

from haulscope.llm.neighbours import build_index, nearest_neighbours, search_index
from haulscope.llm.queries import SEARCH_RELAXATION, nearest_embeddings
from haulscope.llm.queries_sql import EXACT_NEIGHBOURS_SQL
from haulscope.sources.tables import replace_table
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import make_df, run_query, with_conflicting_columns

# Low dimensionality triggers tree pruning. A third of the rows share the same vector.
VECTORS = np.random.default_rng(0).normal(size=(6000, 6)).astype(np.float32)
VECTORS[::3] = VECTORS[0]
QUERY_IDS = range(0, len(VECTORS), 50)


def nearest_by_brute_force(k=5):
    vectors = VECTORS.astype(float)
    norms = np.sqrt((vectors**2).sum(axis=1))
    for query_id in QUERY_IDS:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        scores[query_id] = -np.inf
        for rank, vec_id in enumerate(
            np.argsort(-scores, kind="stable")[:k].tolist(), start=1
        ):
            yield query_id, rank, vec_id, float(scores[vec_id])


def recall(actual, expected):
    expected_pairs = {(row[0], row[2]) for row in expected}
    return len(expected_pairs & {(row[0], row[2]) for row in actual}) / len(
        expected_pairs
    )


@pytest.fixture(scope="module")
def search(spark, tmp_path_factory):
    vectors = make_df(spark, "embeddings", enumerate(VECTORS.tolist()))
    index_dir = str(tmp_path_factory.mktemp("index"))
    index = replace_table(build_index(vectors, values_per_shard=12_000), index_dir)
    assert collect_sorted_rows(index.selectExpr("count(*)", "sum(size(ids))")) == [
        (3, len(VECTORS))
    ]
    queries = vectors.filter("vec_id % 50 = 0")
    return lambda relaxation: search_index(
        index, queries, 5, relaxation, values_per_block=300
    )


def test_search_is_exact_without_relaxation(search):
    assert_rows_equal(search(1.0), nearest_by_brute_force())


def test_relaxation_lowers_recall_but_respects_error_bound(search):
    exact = {row[:2]: row for row in nearest_by_brute_force()}
    relaxed = collect_sorted_rows(search(SEARCH_RELAXATION))
    over_relaxed = collect_sorted_rows(search(1000.0))
    assert recall(over_relaxed, exact.values()) < recall(relaxed, exact.values())
    assert recall(relaxed, exact.values()) >= 0.9
    for row in relaxed:
        assert 1 - row[3] <= SEARCH_RELAXATION**2 * (1 - exact[row[:2]][3]) + 1e-12


def test_ignores_invalid_vectors_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *[(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, -3e38]), (3, [-1e-40, 0.0])],
        *[
            (4, [1.0, 2.0, 3.0]),
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors, start=10),
        ],
    ]
    vectors = with_conflicting_columns(make_df(spark, "embeddings", rows))
    assert_rows_equal(
        nearest_neighbours(vectors, vectors),
        [
            *[(1, 1, 2, 0.0), (1, 2, 3, -1.0)],
            *[(2, 1, 1, 0.0), (2, 2, 3, 0.0)],
            *[(3, 1, 2, 0.0), (3, 2, 1, -1.0)],
        ],
    )


def test_recall_on_sample_data(spark, sample_dir):
    actual = nearest_embeddings(spark, sample_dir)
    expected = run_query(EXACT_NEIGHBOURS_SQL, sample_dir)
    assert actual.toArrow().schema.types == expected.schema.types
    assert recall(collect_sorted_rows(actual), collect_sorted_rows(expected)) >= 0.99
