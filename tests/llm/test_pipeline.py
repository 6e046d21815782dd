"""Test the corpus pipeline on known cases and every query on empty tables. Texts are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from haulscope.llm import queries
from tests.llm.corpus import (
    SCHEMAS,
    assert_conflicting_columns_preserved,
    random_text,
    split,
    with_conflicting_columns,
    write_corpus,
)

QUERIES = (
    queries.repeated_passages,
    queries.nearest_embeddings,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.archived_pages,
    queries.url_verdicts,
    queries.source_mix,
    queries.language_model_scores,
    queries.benchmark_overlap,
    queries.near_copy_groups,
    corpus_pipeline.run,
)


def text(seed, num_words=100):
    return random_text(seed, num_words, vocabulary=300)


CLEAN_DOCS = {n: text(n) for n in range(150)} | {150: text(150, 3000), 151: None}
TOXIC_DOCS = {
    n: f"{text(n, n % 50)} grumblewart {text(-n - 1000, 50)}" for n in range(200, 250)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1].upper(), 301: f"{CLEAN_DOCS[150]} w1", 302: ""}
REPEATED_PASSAGE_DOCS = {400: f"{text(400)}\n{text(2, 60)}", 401: text(3, 20)}
CONTAMINATED_DOCS = {500: f"{text(500)} {text(999, 12).upper()}."}


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
    )
    rows = [(n, body, ("web", "books", None)[n % 3]) for n, body in texts.items()]
    data_dir = write_corpus(
        tmp_path / "data",
        documents=[*rows, rows[0], (None, text(777), "web")],
        labels=[
            (n, None, int(n in TOXIC_DOCS)) for n in [*range(120), *range(200, 240)]
        ],
        benchmark=[(1, text(999, 12))],
    )
    docs = queries.read_table(spark, data_dir, "documents").withColumn(
        "n_chars", length("text")
    )
    docs = with_conflicting_columns(docs).withColumns(
        {"score": lit(1), "removed": lit(2)}
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        result = spark.read.parquet(str(tmp_path / name))
        assert result.dtypes[: len(docs.columns)] == docs.dtypes
        assert result.columns == docs.columns or name == "mixing"
        docs, rows_by_stage[name] = result, result.collect()

    def get_doc_ids(stage_name):
        return sorted(
            row.doc_id for row in rows_by_stage[stage_name] if row.doc_id is not None
        )

    assert set(get_doc_ids("toxicity")) == texts.keys() - TOXIC_DOCS.keys()
    assert get_doc_ids("near_dedup") == [
        *CLEAN_DOCS,
        *REPEATED_PASSAGE_DOCS,
        *CONTAMINATED_DOCS,
    ]
    assert get_doc_ids("substring_dedup") == [*CLEAN_DOCS, 400, *CONTAMINATED_DOCS]
    retained_texts = {row.doc_id: row.text for row in rows_by_stage["decontamination"]}
    assert retained_texts == CLEAN_DOCS | {400: f"{text(400)}\n", None: text(777)}
    word_count = sum(len(split(body)) for body in retained_texts.values())
    assert sum(
        len(split(row.text)) for row in rows_by_stage["mixing"]
    ) == pytest.approx(word_count, abs=1)
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["mixing"])
    assert_conflicting_columns_preserved(docs)


def test_run_writes_output_of_every_stage(spark, sample_dir, tmp_path):
    mixed_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    stage_outputs = (
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    )
    counts = [docs.count() for docs in stage_outputs]
    assert 1000 > counts[0] > counts[1] >= counts[2] > counts[3] > 700
    assert mixed_df.count() == counts[4]


@pytest.mark.parametrize("job", QUERIES)
def test_empty_tables_return_empty_result(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", QUERIES)
def test_handles_null_filled_tables(spark, tmp_path, job):
    data_dir = write_corpus(
        tmp_path, **dict.fromkeys(SCHEMAS, [(None,), (None,), (1,)])
    )
    assert len(job(spark, data_dir).collect()) <= 3
