"""Build a training mix from raw documents in five stages, persisting the output of each.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <out>

Each stage takes the session, the output of the previous stage, and the data directory, which
contains ``documents``, ``labels`` and ``benchmark``. All but the last stage preserve their input
columns, regardless of name, and empty input produces empty output. ``n_chars``, if present, is
recomputed whenever a text is shortened.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from haulscope.llm import queries
from haulscope.llm.columns import WHITE_SPACE, unique_column_name
from haulscope.llm.decontamination import drop_contaminated
from haulscope.llm.mixing import cyclic_weights, mix
from haulscope.llm.simhash import drop_near_duplicates
from haulscope.llm.substrings import remove_repeated_passages
from haulscope.llm.toxicity import drop_toxic
from haulscope.session import build_session, resolve_job_dir
from haulscope.sources.tables import create_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages also found under a lower id. Drop only documents that lose all words."""
    spans_column = unique_column_name(docs, "removed")
    deduped_df = remove_repeated_passages(
        docs, queries.REPEAT_WINDOW, spans_column=spans_column
    )
    is_modified = size(spans_column) > 0
    filtered_df = deduped_df.filter(
        ~is_modified | col("text").rlike(f"[^{WHITE_SPACE}]")
    )
    return _update_char_count(filtered_df, is_modified).drop(spans_column)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark n-gram. Null and empty texts are kept."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, queries.BENCHMARK_WINDOW)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy, with ``epoch`` and ``n_words``. Drop texts without words."""
    weights = cyclic_weights(docs, queries.WEIGHT_CYCLE)
    return _update_char_count(
        mix(docs, weights, max_epochs=queries.MAX_EPOCHS), lit(True)
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under the stage's name."""
    job_dir = resolve_job_dir(spark, out_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = create_table(stage(spark, docs, sf_dir), f"{job_dir}/{name}")
    return docs


def _update_char_count(docs: DataFrame, is_modified: Column) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", when(is_modified, length).otherwise(col("n_chars"))
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data, arguments.out)
