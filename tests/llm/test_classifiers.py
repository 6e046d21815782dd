"""Tests for the toxicity and quality classifiers, evaluated on held-out texts.

All insults and low-quality texts are synthetic.
"""

import random
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, unhex

from haulscope.llm import quality, recurrent
from haulscope.llm.parcels import RecordShuffler
from haulscope.llm.queries import quality_scores, read_table, toxicity_scores
from haulscope.llm.toxicity import (
    WINDOW_WORDS,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from haulscope.llm.training import sample_labelled_texts, sigmoid
from haulscope.llm.words import TokenizedTexts, lengths_to_offsets
from haulscope.session import MAX_BROADCAST_BYTES, overridden
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    count_bytes_added,
    get_file_sizes,
    make_df,
    random_text,
    split,
    with_conflicting_columns,
    write_corpus,
)

INSULTS = ("grumblewart", "snivelsnout", "dunderclod")


def make_clean_text(seed, words=80):
    return random_text(seed, words, vocabulary=300)


def make_toxic_text(seed, position=None, insult=None, words=80):
    rng = random.Random(seed)
    tokens = make_clean_text(seed, words).split()
    tokens[rng.randrange(words) if position is None else position] = (
        insult or rng.choice(INSULTS)
    )
    return " ".join(tokens)


def make_low_quality_text(seed):
    all_caps_text = " ".join(
        f"{word.upper()}!!" for word in make_clean_text(seed).split()
    )
    return all_caps_text if seed % 2 else f"{make_clean_text(seed, 1)} " * 80


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def held_out_accuracy(spark, data_dir, scored_df, label_col):
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    return held_out_df.agg(
        avg((col("predicted") == col(label_col)).cast("int"))
    ).first()[0]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (n, make_clean_text(n) if n % 4 else make_toxic_text(n)) for n in range(240)
    ] + [(240, None), (None, "x")]
    labels = [(n, int(n % 4 == 0)) for n in range(242)] + [(1, None), (None, 1), (2, 0)]
    docs = with_conflicting_columns(make_df(spark, "documents", rows))
    return train_toxicity(docs, make_labels_df(spark, labels))


def test_recurrent_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: value.shape for name, value in recurrent.init_weights(3, 2, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0.0, 1, 1, 0])
    mask = np.arange(5)[:, None] < [5, 3, 1, 5]

    def compute_loss():
        logits = recurrent.logits(weights, inputs, mask)
        return (np.logaddexp(0, logits) - labels * logits).mean()

    d_weights, d_inputs = recurrent.compute_gradients(weights, inputs, mask, labels)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], d_weights[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_detects_single_insult_at_any_position(toxicity_model):
    num_words = 3 * WINDOW_WORDS + 5
    toxic_texts = pa.array(
        [make_toxic_text(500 + n, n, words=num_words) for n in range(num_words)]
    )
    assert toxicity_model(toxic_texts).min() > 0.5
    assert (
        toxicity_model(
            pa.array([make_clean_text(500 + n, num_words) for n in range(num_words)])
        ).max()
        < 0.5
    )


def test_character_features_generalize_to_unseen_spellings(toxicity_model):
    spellings = ("GRUMBLEWART!", "grumblewarts", "you-dunderclod")
    scores = toxicity_model(
        pa.array(
            [
                make_clean_text(900),
                *(make_toxic_text(900, 7, word) for word in spellings),
            ]
        )
    )
    assert scores[1] > 0.5 and scores[2:].min() > 10 * scores[0]


def test_repeated_benign_word_is_not_toxic(toxicity_model):
    assert toxicity_model(pa.array([f"w{n} " * 100 for n in range(300)])).max() < 0.5


def test_drop_toxic_handles_long_texts_and_keeps_edge_case_rows(spark, toxicity_model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "!!! ..."),
        (None, "w1"),
        (4, "x" * 10**6),
        (2, ""),
    ]
    clean_rows.append((5, make_clean_text(1000, 100_000)))
    toxic_rows = [
        (6, make_toxic_text(1000, 99_999, words=100_000)),
        (7, "w1 snivelsnout w2"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "documents", clean_rows + toxic_rows)
    )
    filtered_df = drop_toxic(docs.withColumn("score", lit("mine")), toxicity_model)
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "score"),
        [(*row, "mine") for row in clean_rows],
    )
    assert_conflicting_columns_preserved(filtered_df)


def test_score_toxicity_handles_invalid_utf8(spark, toxicity_model):
    docs = spark.range(1).select(unhex(lit("61FF20FE")).cast("string").alias("text"))
    assert 0 <= score_toxicity(docs, toxicity_model).select("score").first()[0] < 0.5


@pytest.mark.parametrize("train", [train_toxicity, quality.train_quality])
@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_score_is_constant_with_fewer_than_two_classes(spark, train, labels):
    model = train(
        make_df(spark, "documents", [(1, "a"), (2, "b")]), make_labels_df(spark, labels)
    )
    assert model(pa.array(["a", None])).tolist() == [labels[0][1] if labels else 0] * 2


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(n, f"{n:010d}") for n in range(200)] + [(200, "x" * 1000)]
    docs = make_df(spark, "documents", rows)
    labels = [(n, int(n >= 180)) for n in range(201)]

    def sample_docs(docs, *args):
        return sample_labelled_texts(docs, make_labels_df(spark, labels), *args)

    assert np.bincount(
        sample_docs(docs, 30, 10**6, True).labels.astype(int)
    ).tolist() == [15, 15]
    assert len(sample_docs(docs, 1000, 255).texts) == 25
    assert (
        sample_docs(docs, 50, 400).texts
        == sample_docs(docs.repartition(7), 50, 400).texts
    )


def test_context_sums_aggregate_neighbours_across_all_texts(spark):
    texts = [
        None,
        "",
        "alone",
        *(random_text(n, n, vocabulary=9) for n in range(30)),
        "A b, 3! é",
    ]
    texts += [random_text(1, 5000, vocabulary=10**6), "again " * 500]
    actual = quality.compute_context_sums(
        make_df(spark, "documents", enumerate(texts))
    ).toArrow()
    expected = {
        word: np.zeros(quality.DIMENSIONS, int)
        for text in texts
        for word in split(text)
    }
    for words in filter(None, map(split, texts)):
        _, dimensions, signs = quality.index_vectors(pa.array(words))
        for i, word in enumerate(words):
            for j in range(i - quality.CONTEXT_RADIUS, i + quality.CONTEXT_RADIUS + 1):
                if j != i and 0 <= j < len(words):
                    np.add.at(expected[word], dimensions[:, j], signs[:, j])
    keys = quality.index_vectors(pa.array(list(expected)))[0]
    sums = dict(
        zip(
            actual["key"].to_pylist(),
            quality.unpack_sums(actual["sums"].combine_chunks()),
        )
    )
    assert len(actual) == len(expected)
    assert np.array_equal([sums[key] for key in keys], list(expected.values()))


def test_multi_pass_context_sums_match_single_pass_and_tokenize_once(
    spark, monkeypatch
):
    texts = [
        None,
        "",
        "again " * 70_000,
        *(random_text(n, 300, vocabulary=2000) for n in range(40)),
    ]
    docs = make_df(spark, "documents", enumerate(texts))
    single_pass_sums = quality.compute_context_sums(docs).toArrow().sort_by("key")
    tokenized_count = spark.sparkContext.accumulator(0)
    original_sum_neighbours = quality._sum_neighbours

    def sum_neighbours_spy(*args):
        batches = list(args[-1])
        tokenized_count.add(sum(map(len, batches)))
        return original_sum_neighbours(*args[:-1], batches)

    monkeypatch.setattr(quality, "_WAVE_BYTES", 1000)
    monkeypatch.setattr(quality, "_sum_neighbours", sum_neighbours_spy)
    assert (
        quality.compute_context_sums(docs).toArrow().sort_by("key") == single_pass_sums
    )
    assert sum(single_pass_sums["count"].to_pylist()) == sum(
        len(split(text)) for text in texts
    )
    assert tokenized_count.value == len(texts)


def test_joined_and_broadcast_word_vectors_give_same_scores(spark):
    rows = [
        (n, make_clean_text(n) if n % 3 else make_low_quality_text(n))
        for n in range(60)
    ] + [(60, None), (61, make_clean_text(1))]
    docs = make_df(spark, "documents", rows)
    labels = make_labels_df(spark, ((n, int(n % 3 > 0)) for n in range(40)))
    docs_to_score = make_df(spark, "documents", [*rows, (62, "unseen w1")])

    def train_and_score(broadcast_bytes):
        with overridden(spark, {MAX_BROADCAST_BYTES: str(broadcast_bytes)}):
            return quality.score_quality(
                docs_to_score, quality.train_quality(docs, labels)
            )

    assert_rows_equal(train_and_score(0), collect_sorted_rows(train_and_score(10**8)))


def test_multi_pass_scoring_matches_single_pass_with_bounded_disk_usage(
    spark, monkeypatch
):
    rows = [
        (n, random_text(n, 2000) if n % 3 else make_low_quality_text(n) * 9)
        for n in range(60)
    ]
    docs = make_df(spark, "documents", rows)
    labels = make_labels_df(spark, ((n, int(n % 3 > 0)) for n in range(12)))
    single_pass_df = quality.score_quality(docs, quality.train_quality(docs, labels))
    expected = collect_sorted_rows(single_pass_df.drop("text"))

    corpus_bytes = sum(len(text) for _, text in rows)
    monkeypatch.setattr(quality, "_WAVE_BYTES", corpus_bytes // 2, raising=False)
    with overridden(spark, {MAX_BROADCAST_BYTES: "0"}):
        model = quality.train_quality(docs, labels)
    monkeypatch.setattr(quality, "_BUCKET_BYTES", corpus_bytes // 50, raising=False)
    sizes_before = get_file_sizes(spark)
    scored_df = quality.score_quality(docs, model).drop("text")
    assert_rows_equal(scored_df, expected)
    assert count_bytes_added(spark, sizes_before) < 3 * corpus_bytes


def test_small_partitions_do_not_inflate_shuffled_vector_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    rows = [(n, random_text(n, 200, vocabulary=20)) for n in range(16 * cores)]
    docs = make_df(spark, "documents", rows).repartition(4 * cores)
    with overridden(spark, {MAX_BROADCAST_BYTES: "0"}):
        model = quality.train_quality(
            docs, make_labels_df(spark, ((n, n % 2) for n in range(8)))
        )
    request_count = spark.sparkContext.accumulator(0)
    original_answer = quality._answer

    def answer_spy(shuffler, requests, entries):
        request_count.add(len(requests))
        return original_answer(shuffler, requests, entries)

    monkeypatch.setattr(quality, "_answer", answer_spy)
    assert quality.score_quality(docs, model).filter(
        "score IS NOT NULL"
    ).count() == len(rows)
    assert 20 <= request_count.value <= 20 * cores


def test_scores_are_independent_of_vocabulary_bucket_count(spark, monkeypatch):
    docs = make_df(
        spark,
        "documents",
        [
            (n, make_clean_text(n) if n % 3 else make_low_quality_text(n))
            for n in range(30)
        ],
    )
    labels = make_labels_df(spark, ((n, int(n % 3 > 0)) for n in range(20)))
    expected = collect_sorted_rows(
        quality.score_quality(docs, quality.train_quality(docs, labels))
    )
    monkeypatch.setattr(quality, "_WORDS_AT_ONCE", 5)
    monkeypatch.setattr(quality, "_HEAD_WORDS", 40)
    assert_rows_equal(
        quality.score_quality(docs, quality.train_quality(docs, labels)), expected
    )


@pytest.mark.parametrize("copies", [1, 2, 256, 257, 3000])
def test_packed_sums_are_exact_across_carry_boundaries(copies):
    values = np.array(
        [0, 127, -128, 128, -129, 32_639, 32_640, -32_768, 2**31, -(2**40)]
    )
    sums = np.outer(values, np.resize([1, -1, 0], quality.DIMENSIONS))
    records = quality._entries(np.arange(len(values)) - 4, sums)
    records["count"][: len(values)] = 3
    actual = quality._add_sums(quality._concat_entries([records] * copies)).sort_by(
        "key"
    )
    assert actual["count"].to_pylist() == [3 * copies] * len(values)
    assert np.array_equal(quality.unpack_sums(actual["sums"]), copies * sums)


def test_pooling_covers_full_texts_with_bounded_memory():
    rng = np.random.default_rng(0)
    lengths = np.array([0, 1, 1022, 1024, 2, 1025, 0, 1026, 7, 60_000, 2049, 1, 0])
    vectors = rng.normal(0, 0.05, (50, quality.DIMENSIONS)).astype(np.float32)
    tokenized = TokenizedTexts(
        pa.nulls(50), rng.integers(50, size=lengths.sum()), lengths_to_offsets(lengths)
    )
    tracemalloc.start()
    try:
        pooled = quality._pool(tokenized, vectors, (vectors**2).sum(axis=1))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

    assert not pooled[lengths == 0].any()
    for text_index in np.flatnonzero(lengths):
        text_vectors = vectors[tokenized.codes[tokenized.owners == text_index]].astype(
            float
        )
        adjacent_similarity = np.exp(
            -4 * (np.diff(text_vectors, axis=0) ** 2).sum(axis=1)
        ).sum() / len(text_vectors)
        expected = [
            *text_vectors.mean(axis=0),
            text_vectors.var(axis=0).sum(),
            adjacent_similarity,
            np.log1p(len(text_vectors)),
        ]
        assert pooled[text_index] == pytest.approx(expected, abs=1e-6)
    assert peak_bytes < lengths.max() * vectors[0].nbytes / 4


def test_pooling_peak_memory_does_not_grow_with_chunk_count():
    request_shuffler = RecordShuffler(quality._REQUEST_DTYPE, 1)
    response_shuffler = RecordShuffler(quality._RESPONSE_DTYPE, 1)
    head_broadcast = SimpleNamespace(
        value=np.empty((0, quality.DIMENSIONS), np.float32)
    )

    def make_chunk(chunk_id):
        text = " ".join(f"w{chunk_id}x{n}" for n in range(40_000))
        batch = pa.record_batch({"hash": [chunk_id], "text": [text], "row": [chunk_id]})
        return next(
            quality._tokenize_chunks(
                request_shuffler, response_shuffler, lambda: np.empty(0, int), [batch]
            )
        )

    def pool_and_measure_memory(chunks):
        chunk_table = pa.Table.from_batches(chunks).drop_columns("questions")
        tracemalloc.start()
        try:
            pooled = quality._pool_chunks(
                head_broadcast, list, np.empty(0, response_shuffler.layout), chunk_table
            )
            return pooled, tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    chunks = [make_chunk(chunk_id) for chunk_id in range(4)]
    chunk_results, chunk_peaks = zip(
        *(pool_and_measure_memory([chunk]) for chunk in chunks)
    )
    combined_result, combined_peak = pool_and_measure_memory(chunks)
    assert combined_result == pa.concat_tables(chunk_results)
    assert combined_peak < 1.1 * min(chunk_peaks)


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert quality.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_quality_model_classifies_held_out_texts_and_scores_edge_case_rows(spark):
    rows = [
        (n, make_clean_text(n) if n % 3 else make_low_quality_text(n))
        for n in range(400)
    ]
    edge_case_rows = [
        (None, "w1"),
        (500, None),
        (501, ""),
        (501, ""),
        (502, make_clean_text(1, 200_000)),
    ]
    docs = with_conflicting_columns(make_df(spark, "documents", rows + edge_case_rows))
    model = quality.train_quality(
        docs, make_labels_df(spark, ((n, int(n % 3 > 0)) for n in range(300)))
    )
    scored_df = quality.score_quality(docs, model)
    scores = collect_sorted_rows(scored_df.select("doc_id", "score"))
    assert len(scores) == 405 and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score > 0.5) == (n % 3 > 0) for n, score in scores if n in range(300, 400)
    )
    assert_conflicting_columns_preserved(scored_df)


@pytest.mark.parametrize("job", [toxicity_scores, quality_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, job):
    def run_job(flip_held_out):
        flips = [
            flip_held_out and zlib.crc32(str(n).encode()) % 5 == 0 for n in range(60)
        ]
        labels = [(n, n % 2 ^ flip, n % 2 ^ flip) for n, flip in enumerate(flips)]
        docs = [
            (n, make_toxic_text(n) if n % 2 else make_low_quality_text(n))
            for n in range(60)
        ]
        return job(
            spark,
            write_corpus(tmp_path / str(flip_held_out), documents=docs, labels=labels),
        )

    assert_rows_equal(run_job(True), collect_sorted_rows(run_job(False)))


@pytest.mark.parametrize(
    ("job", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_held_out_accuracy_on_sample_data(spark, sample_dir, job, label):
    assert held_out_accuracy(spark, sample_dir, job(spark, sample_dir), label) >= 0.94
