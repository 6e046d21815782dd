"""Test substring deduplication against a brute-force sliding window search."""

import random

import pytest

from haulscope.llm.queries import repeated_passages
from haulscope.llm.queries_sql import REPEATED_PASSAGES_SQL
from haulscope.llm.substrings import difference_cover, remove_repeated_passages
from haulscope.session import overridden
from tests.comparison import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_tables_equal,
    make_df,
    random_text,
    run_query,
    split,
    with_conflicting_columns,
)


def deduplicate_by_brute_force(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for passage in get_ngrams(split(text)) if doc_id is not None else ():
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, text in rows:
        words, removed_positions = split(text), set()
        for start, passage in enumerate(get_ngrams(words)):
            if doc_id is not None and min_doc_ids[passage] < doc_id:
                removed_positions.update(range(start, start + window))
        yield doc_id, [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, window=13, period=None):
    deduped_df = remove_repeated_passages(
        make_df(spark, "documents", rows), window, period
    )
    actual = [(row.doc_id, split(row.text)) for row in deduped_df.collect()]
    assert sorted(actual, key=str) == sorted(
        deduplicate_by_brute_force(rows, window), key=str
    )


def test_difference_cover_is_complete_and_within_size_bound():
    for period in range(1, 200):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= (2 * period) ** 0.5 + 1


@pytest.mark.parametrize(
    ("window", "period"), [(13, None), (13, 13), (8, 3), (1, None)]
)
def test_two_word_vocabulary_matches_brute_force(spark, window, period):
    rng = random.Random(window)
    rows = [
        (n - 40, random_text(n, rng.randrange(70), vocabulary=2)) for n in range(120)
    ]
    assert_matches_brute_force(spark, rows, window, period)


def test_detects_13_word_but_not_12_word_repeats_at_every_alignment(spark):
    rows = []
    for case, (left_offset, right_offset) in enumerate(
        (a, b) for a in range(7) for b in range(7)
    ):
        for length in (12, 13):
            passage = random_text(1000 * length + case, length)
            rows.append((len(rows), f"{random_text(len(rows), left_offset)} {passage}"))
            rows.append(
                (len(rows), f"{random_text(len(rows), right_offset)} {passage}")
            )
    assert_matches_brute_force(spark, rows)


def test_handles_edge_case_rows_long_text_and_frequent_passage(spark):
    common = random_text(1, 20)
    long_text = random_text(2, 900_000)
    rows = [
        *((100 + n, f"{random_text(100 + n, n % 9)} {common}") for n in range(300)),
        *[(None, common), (1, None), (2, ""), (3, " \n\t "), (4, "same " * 500)],
        *[(5, "x " + "same " * 400), (6, long_text), (7, long_text[-500:])],
        *[(8, random_text(8, 30))] * 2,
        *[
            (9, random_text(8, 30)),
            (9, random_text(9, 30)),
            (2**62, f"{common} and again {common}"),
        ],
    ]
    assert_matches_brute_force(spark, rows)


def test_preserves_whitespace_and_other_columns(spark):
    passage = random_text(1, 13)
    rows = [
        (1, f"  {passage}\n", "a"),
        (2, f"First\u00a0line.\n\n{passage}\tlast  one", None),
    ]
    docs = with_conflicting_columns(make_df(spark, "documents", rows))
    deduped_df = remove_repeated_passages(docs)
    assert deduped_df.columns == [*docs.columns, "removed"]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "source", "removed"),
        [
            (*rows[0], []),
            (2, "First\u00a0line.\n\nlast  one", None, [{"start": 1, "stop": 14}]),
        ],
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_sample_matches_sql_and_shuffles_texts_once(spark, sample_dir):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = repeated_passages(spark, sample_dir)
        assert_tables_equal(result, run_query(REPEATED_PASSAGES_SQL, sample_dir))
    assert "ReusedExchange" in get_physical_plan(result)


def test_downstream_filter_does_not_reevaluate_span_udf(spark):
    deduped_df = remove_repeated_passages(make_df(spark, "documents", [(1, "a")]))
    assert (
        get_physical_plan(deduped_df.filter("text != ''")).count(") ArrowEvalPython")
        == 1
    )


def test_rejects_period_longer_than_window(spark):
    with pytest.raises(ValueError, match="period"):
        collect_sorted_rows(
            remove_repeated_passages(make_df(spark, "documents", []), 5, 6)
        )
