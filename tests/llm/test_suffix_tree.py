"""Test the suffix tree model against a dictionary-based reference implementation."""

import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark import Broadcast, SparkContext
from pyspark.sql.functions import avg, col

from haulscope.llm.queries import language_model_scores
from haulscope.llm.queries_sql import WORD_COUNT_SCORES_SQL
from haulscope.llm.suffix_tree import score_with_tree, train_suffix_tree
from haulscope.session import MAX_BROADCAST_BYTES, overridden
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    assert_tables_equal,
    count_bytes_added,
    get_file_sizes,
    make_df,
    lower_ascii,
    random_text,
    run_query,
    split,
    with_conflicting_columns,
)

END_TOKEN = " "
DEPTH, MIN_COUNT, PRIOR = 3, 3, 8.0


class ReferenceSuffixTree:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for history, token in (step for text in texts for step in self.steps(text)):
            for depth in range(len(history) + 1):
                self.after[history[depth:]][token] += 1
        self.root = self.after[()]
        self.states = {}
        for context in sorted(self.after, key=len)[1:]:
            self.consider(context)

    @staticmethod
    def steps(text):
        tokens = [END_TOKEN, *split(lower_ascii(text)), END_TOKEN]
        return [
            (tuple(tokens[max(i - DEPTH, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def consider(self, context):
        total = self.after[context].total()
        frequent_counts = {
            token: n for token, n in self.after[context].items() if n >= MIN_COUNT
        }
        parent_probs = {
            token: self.probability(context[1:], token) for token in frequent_counts
        }
        bins = [
            (frequent_counts[token], parent_probs[token]) for token in frequent_counts
        ]
        bins.append(
            (total - sum(frequent_counts.values()), 1 - sum(parent_probs.values()))
        )
        divergence = sum(n * math.log(n / total / prob) for n, prob in bins if n)
        if (
            frequent_counts
            and divergence > len(frequent_counts) * math.log(self.root.total()) / 2
        ):
            probs = {
                t: (frequent_counts[t] + PRIOR * parent_probs[t]) / (total + PRIOR)
                for t in frequent_counts
            }
            self.states[context] = probs, (1 - sum(probs.values())) / (
                1 - sum(parent_probs.values())
            )

    def probability(self, history, token):
        if not history:
            return (self.root[token] + 0.1) / (
                self.root.total() + 0.1 * (len(self.root) + 1)
            )
        probs, backoff_weight = self.states.get(history, ({}, 1))
        return probs.get(token) or backoff_weight * self.probability(history[1:], token)

    def describe(self, text):
        steps = self.steps(text)
        return (
            len(steps),
            sum(token in self.root for _, token in steps),
            sum(math.log10(self.probability((), token)) for _, token in steps),
            sum(math.log10(self.probability(*step)) for step in steps),
        )


def generate_phrases(seed, count):
    """Generate text in which the word after "the old" depends on the word before it."""
    rng = random.Random(seed)
    choices = ["feed the old cat", "Sail the old boat", "the end", "É", "é", "noise"]
    return " ".join(
        f"{rng.choice(choices)} {random_text(rng.random(), 1, 300)}"
        for _ in range(count)
    )


TRAINING_TEXTS = [
    *(generate_phrases(n, n % 20) for n in range(60)),
    None,
    "",
    "",
    "\t",
    generate_phrases(7, 7),
]


@pytest.fixture(scope="module")
def plain():
    return ReferenceSuffixTree(TRAINING_TEXTS)


@pytest.fixture(scope="module")
def tree(spark):
    return train_suffix_tree(
        with_conflicting_columns(make_df(spark, "documents", enumerate(TRAINING_TEXTS)))
    )


def test_reference_probabilities_sum_to_one_in_every_state(plain):
    for context in [(), *plain.states]:
        tokens = [*plain.root, "unseen"]
        assert sum(
            plain.probability(context, token) for token in tokens
        ) == pytest.approx(1)


def test_retains_only_informative_contexts(tree, plain):
    assert ("feed", "the", "old") in plain.states and ("old", "cat") not in plain.states
    counts_by_depth = Counter(map(len, plain.states))
    assert tree.retained_contexts() == [
        counts_by_depth[1],
        counts_by_depth[2],
        counts_by_depth[3],
    ]


def test_scores_match_reference_tree(spark, tree, plain):
    rows = [
        *((n, generate_phrases(100 + n, n)) for n in range(20)),
        *[
            (None, "feed the old boat"),
            (30, None),
            (31, "unseen " * 200),
            (32, generate_phrases(1, 5000)),
        ],
        *[(33, "the end"), (33, "the end"), (33, "the old")],
    ]
    scored = score_with_tree(
        with_conflicting_columns(make_df(spark, "documents", rows)), tree
    )
    assert_rows_equal(
        scored, [(doc_id, *plain.describe(text)) for doc_id, text in rows]
    )


def test_learns_min_count_phrase_among_millions_of_tokens(spark):
    texts = ["filler " * 100_000] * 31 + ["rare pair"] * MIN_COUNT
    tree = train_suffix_tree(make_df(spark, "documents", enumerate(texts)))
    scored = score_with_tree(
        make_df(spark, "documents", [(1, "rare pair"), (2, "pair rare")]), tree
    )
    scores = dict(collect_sorted_rows(scored.select("doc_id", "score")))
    assert scores[1] > -3 and scores[2] < -15


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_scores_are_independent_of_broadcast_limit(spark, plain, broadcast_bytes):
    rows = list(
        enumerate([*TRAINING_TEXTS, generate_phrases(100, 50), "unseen old cat"])
    )
    with overridden(spark, {MAX_BROADCAST_BYTES: str(broadcast_bytes)}):
        tree = train_suffix_tree(make_df(spark, "documents", enumerate(TRAINING_TEXTS)))
        scored = score_with_tree(make_df(spark, "documents", rows), tree)
    assert_rows_equal(
        scored, [(doc_id, *plain.describe(text)) for doc_id, text in rows]
    )


def test_retained_disk_usage_is_below_input_size_with_saturated_filters(spark):
    texts = [random_text(n, 2000) for n in range(100)]
    docs = make_df(spark, "documents", enumerate(texts))
    initial_sizes = get_file_sizes(spark)
    with overridden(spark, {MAX_BROADCAST_BYTES: "0"}):
        scored = score_with_tree(docs, train_suffix_tree(docs))
        assert_rows_equal(scored.select("n_tokens", "n_known"), [(2001, 2001)] * 100)
    assert count_bytes_added(spark, initial_sizes) < sum(map(len, texts))


@pytest.mark.parametrize(("broadcast_bytes", "expected_passes"), [(10**8, 5), (0, 10)])
def test_scans_tokens_only_as_often_as_filters_require(
    spark, monkeypatch, broadcast_bytes, expected_passes
):
    # The duplicates give every level enough entries to saturate a single-cell filter.
    duplicates = [random_text(1, 300, vocabulary=12)] * 15
    texts = [
        *TRAINING_TEXTS,
        *duplicates,
        *(random_text(n, 400, vocabulary=1000) for n in range(30)),
    ]
    docs = make_df(spark, "documents", enumerate(texts))
    passes = []
    map_in_arrow = type(docs).mapInArrow

    def spy_map_in_arrow(df, *args):
        passes.append("codes" in df.columns)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    with overridden(spark, {MAX_BROADCAST_BYTES: str(broadcast_bytes)}):
        scored = score_with_tree(docs, train_suffix_tree(docs))
    reference = ReferenceSuffixTree(texts)
    assert_rows_equal(
        scored,
        [(doc_id, *reference.describe(text)) for doc_id, text in enumerate(texts)],
    )
    assert sum(passes) == expected_passes


def test_each_broadcast_is_destroyed_when_its_step_ends(spark, monkeypatch, plain):
    active_broadcasts, active_counts = set(), []
    broadcast = SparkContext.broadcast
    destroy = Broadcast.destroy

    def spy_broadcast(sc, value):
        handle = broadcast(sc, value)
        active_broadcasts.add(handle)
        active_counts.append(len(active_broadcasts))
        return handle

    def spy_destroy(handle):
        active_broadcasts.remove(handle)
        destroy(handle)

    monkeypatch.setattr(SparkContext, "broadcast", spy_broadcast)
    monkeypatch.setattr(Broadcast, "destroy", spy_destroy)
    docs = make_df(spark, "documents", enumerate(TRAINING_TEXTS))
    tree = train_suffix_tree(docs)
    assert max(active_counts) == 2 and not active_broadcasts
    scored = score_with_tree(docs, tree)
    assert not active_broadcasts
    assert_rows_equal(
        scored,
        [(doc_id, *plain.describe(text)) for doc_id, text in enumerate(TRAINING_TEXTS)],
    )


def test_large_model_is_broadcast_intact_without_driver_copy(spark):
    num_words = 100_000
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 1000))
        for start in range(0, num_words, 1000)
    ]
    tree = train_suffix_tree(
        make_df(spark, "documents", enumerate(texts * MIN_COUNT)), max_depth=1
    )
    docs = make_df(spark, "documents", enumerate(texts))
    tracemalloc.start()
    try:
        scored = score_with_tree(docs, tree)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < tree.weights.toArrow().nbytes
    with overridden(spark, {MAX_BROADCAST_BYTES: "0"}):
        assert_rows_equal(scored, collect_sorted_rows(score_with_tree(docs, tree)))


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark):
    tree = train_suffix_tree(make_df(spark, "documents", []))
    scored = score_with_tree(make_df(spark, "documents", [(1, "a b")]), tree)
    assert_rows_equal(scored, [(1, 3, 0, 0.0, 0.0)])


def test_sample_unigram_scores_match_sql_and_tree_outperforms_them(spark, sample_dir):
    scored = language_model_scores(spark, sample_dir)
    folds = scored.select("doc_id", "held_out")
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 10 == 0)
        for n, held_out in collect_sorted_rows(folds)
    )
    assert_tables_equal(
        scored.drop("score"), run_query(WORD_COUNT_SCORES_SQL, sample_dir, folds=folds)
    )
    improved_fraction = avg((col("score") > col("base_score")).cast("int"))
    assert scored.filter("held_out").agg(improved_fraction).first()[0] > 0.8
