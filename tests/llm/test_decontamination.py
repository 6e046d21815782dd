"""Tests for benchmark decontamination, using hand-computed cases and reference SQL."""

import re

import pytest

from haulscope.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from haulscope.llm.queries import benchmark_overlap
from haulscope.llm.queries_sql import BENCHMARK_OVERLAP_SQL
from haulscope.session import MAX_BROADCAST_BYTES, overridden
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_tables_equal,
    make_df,
    random_text,
    run_query,
    with_conflicting_columns,
    write_corpus,
)

BENCHMARK_ITEMS = [
    (10, "a b c d"),
    (9, "B, c... D!"),
    (9, "b c d"),
    (7, "Été"),
    (None, "x y"),
    (1, None),
]
DOCS = [
    (1, "Before: A-b_C\nd. Between, b c d"),
    (1, "a b x c d"),
    (2, "été Été"),
    (None, "x y"),
    (None, None),
    *[(3, "")] * 2,
]


def make_spans(*bounds):
    return [{"start": start, "stop": stop} for start, stop in bounds]


@pytest.fixture
def tables(spark):
    docs = make_df(spark, "documents", DOCS)
    benchmark = make_df(spark, "benchmark", BENCHMARK_ITEMS)
    return with_conflicting_columns(docs), with_conflicting_columns(benchmark)


@pytest.mark.parametrize("broadcast_bytes", [10**8, 150])
def test_finds_spans_and_item_ids_with_single_or_multiple_scans(
    spark, tables, broadcast_bytes
):
    with overridden(spark, {MAX_BROADCAST_BYTES: str(broadcast_bytes)}):
        contamination_df = find_contamination(*tables, window=3)
    assert_rows_equal(
        contamination_df,
        [
            (1, 9, make_spans((1, 5), (6, 9)), [9, 10]),
            (1, 5, [], []),
            (2, 2, make_spans((1, 2)), [7]),
            (None, 2, make_spans((0, 2)), []),
            (None, 0, [], []),
            *[(3, 0, [], [])] * 2,
        ],
    )


def test_drops_contaminated_documents(tables):
    filtered_df = drop_contaminated(*tables, window=3)
    assert_rows_equal(filtered_df.select("doc_id", "text"), [DOCS[1], *DOCS[4:]])
    assert_conflicting_columns_preserved(filtered_df)


def test_removes_contaminated_spans(tables):
    cleaned_df = cut_contaminated_spans(*tables, window=3)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(1, "Before: Between, "), DOCS[1], (2, "été "), (None, ""), *DOCS[4:]],
    )
    assert_conflicting_columns_preserved(cleaned_df)


def test_empty_benchmark_drops_no_documents(spark, tables):
    assert drop_contaminated(tables[0], make_df(spark, "benchmark", [])).count() == len(
        DOCS
    )


def test_dense_overlaps_and_long_text_match_sql(spark, tmp_path):
    items = [(n, random_text(n, 5 + n, vocabulary=2)) for n in range(12)] + [
        (99, random_text(99, 12))
    ]
    docs = [(n, random_text(50 + n, n, vocabulary=2)) for n in range(80)]
    docs += [(100, None), (101, f"{random_text(7, 5000)} {random_text(99, 12)}")]
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=items)
    assert_tables_equal(
        benchmark_overlap(spark, data_dir), run_query(BENCHMARK_OVERLAP_SQL, data_dir)
    )


def test_sample_overlap_matches_sql_without_python_udfs(spark, sample_dir):
    result = benchmark_overlap(spark, sample_dir)
    assert_tables_equal(result, run_query(BENCHMARK_OVERLAP_SQL, sample_dir))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
