"""Tests for source mixing, using hand-computed targets and exact word budgets."""

import re

import pytest
from pyspark.sql import functions as F

from haulscope.llm.mixing import cyclic_weights, mix, plan_mix
from haulscope.llm.queries import source_mix
from haulscope.session import overridden
from tests.comparison import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_df,
    random_text,
    split,
    with_conflicting_columns,
)

# 1,000 words in total: 20 in "a", 100 in "b", 800 in "hot" and 80 with a null source.
DOCS = [
    *[(1, random_text(1, 10), "a")] * 2,
    *((10 + n, random_text(n, 25), "b") for n in range(4)),
    *((100 + n, random_text(n, 8), "hot") for n in range(100)),
    *[(None, random_text(2, 80), None), (3, None, None), (4, " ", "blank")],
]


def make_weights_df(spark, *pairs):
    return spark.createDataFrame(list(pairs), "source string, weight double")


def sum_taken_by_source(plan):
    return plan.groupBy("source", "source_size", "target").agg(F.sum("taken"))


@pytest.fixture
def docs(spark):
    return with_conflicting_columns(make_df(spark, "documents", DOCS))


@pytest.fixture
def weights(spark):
    return make_weights_df(
        spark, ("a", 10.0), ("b", 4.0), ("hot", 2.0), (None, 1.0), ("blank", 3.0)
    )


def test_iteratively_redistributes_excess_budget_from_capped_sources(docs, weights):
    assert_rows_equal(
        sum_taken_by_source(plan_mix(docs, weights)),
        [
            ("blank", 0, 0.0, 0),
            ("a", 20, 60.0, 60),
            ("b", 100, 300.0, 300),
            ("hot", 800, 1280 / 3, 427),
            (None, 80, 640 / 3, 213),
        ],
    )


def test_unweighted_sources_get_no_budget_even_when_others_are_exhausted(spark, docs):
    plan = plan_mix(docs, make_weights_df(spark, ("a", 1.0), ("b", 0.0), ("hot", None)))
    assert_rows_equal(
        sum_taken_by_source(plan).where("target > 0"), [("a", 20, 60.0, 60)]
    )
    assert plan.count() == len(DOCS)


def test_mix_matches_planned_word_counts(docs, weights):
    mixed_df = mix(docs, weights)
    original_words = {doc_id: split(text) for doc_id, text, _ in DOCS}
    rows = mixed_df.collect()
    assert all(
        split(row.text) == original_words[row.doc_id][: row.n_words] for row in rows
    )
    assert sum(row.n_words for row in rows) == 1000
    truncated_sources = [
        row.source for row in rows if row.n_words < len(original_words[row.doc_id])
    ]
    assert sorted(truncated_sources, key=str) == [None, "hot"]
    assert {row.epoch: row.n_words for row in rows if not row.source} == {
        0: 80,
        1: 80,
        2: 53,
    }
    assert_conflicting_columns_preserved(mixed_df)


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs, weights):
    baseline = collect_sorted_rows(plan_mix(docs, weights))
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert collect_sorted_rows(plan_mix(docs.repartition(5), weights)) == baseline
    assert collect_sorted_rows(plan_mix(docs, weights, seed=1)) != baseline


def test_truncates_long_text_to_budget(spark):
    docs = make_df(spark, "documents", [(1, random_text(1, 200_000), "a")])
    [row] = mix(docs, make_weights_df(spark, ("a", 1.0)), share=0.75).collect()
    assert split(row.text) == split(random_text(1, 150_000))


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["a", None, "é", "Z", "", "😀", "\uffee", "a"]
    docs = make_df(spark, "documents", [(1, "", source) for source in sources])
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        weights_df = cyclic_weights(docs, (5, 2, 1))
    assert_rows_equal(
        weights_df, zip(["", "Z", "a", "é", "\uffee", "😀", None], [5.0, 2.0, 1.0] * 3)
    )


def test_sample_mix_meets_budgets_without_python_udfs(spark, sample_dir):
    plan = source_mix(spark, sample_dir)
    source_totals = collect_sorted_rows(sum_taken_by_source(plan))
    assert all(abs(taken - target) <= 0.5 for _, _, target, taken in source_totals)
    assert sum(row[2] for row in source_totals) == pytest.approx(
        sum(row[1] for row in source_totals)
    )
    assert plan.where("taken > 3 * size").isEmpty()
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(plan))
