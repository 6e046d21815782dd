"""Queries that run each operator with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    explode,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from haulscope.llm.columns import count_span_words, split_words
from haulscope.llm.decontamination import find_contamination
from haulscope.llm.mixing import cyclic_weights, plan_mix
from haulscope.llm.neighbours import nearest_neighbours
from haulscope.llm.quality import score_quality, train_quality
from haulscope.llm.simhash import simhash_groups
from haulscope.llm.substrings import remove_repeated_passages
from haulscope.llm.suffix_tree import score_with_tree, train_suffix_tree
from haulscope.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from haulscope.llm.url_filter import classify_urls, parse_rules
from haulscope.llm.warc import read_captures, write_archives
from haulscope.session import resolve_job_dir
from haulscope.sources.tables import table_path

REPEAT_WINDOW = 13
BENCHMARK_WINDOW = 10
SHINGLE_WORDS = 3
SIMHASH_RADIUS = 3
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
NEIGHBOURS = 5
QUERY_EVERY = 50
SEARCH_RELAXATION = 3.0
WEIGHT_CYCLE = (5, 2, 1)
MAX_EPOCHS = 3
URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` belongs to the fold held out from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    return train_toxicity(docs, _training_labels(spark, data_dir, "toxic"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages that already occur in an earlier document.

    Return each document's total and removed word counts, and a SHA-256 digest of the remainder.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs, REPEAT_WINDOW).select(
        "doc_id",
        split_words(col("text")).alias("kept"),
        count_span_words(col("removed")).alias("n_removed"),
    )
    return deduplicated.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(vectors, query_vectors, NEIGHBOURS, SEARCH_RELAXATION)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    return _predictions(
        score_toxicity(docs, toxicity_model(spark, data_dir)), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, _training_labels(spark, data_dir, "quality"))
    return _predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record metadata."""
    archive_dir = f"{resolve_job_dir(spark, out_dir)}/archives"
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )

    def extract_page_id(metadata_col: str) -> Column:
        return get(metadata_col, 0)["headers"]["page-id"].cast("long")

    payload_record = coalesce("original.response", "response")
    return read_captures(spark, archive_dir, payloads=False).select(
        extract_page_id("metadata").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's matching URL rule, and whether the URL or an alias of it is blocked."""
    rules = parse_rules(
        spark.range(1).select(explode(lit(list(URL_RULES))).alias("value"))
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a corpus-sized data mix."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, cyclic_weights(docs, WEIGHT_CYCLE), share=1.0, max_epochs=MAX_EPOCHS
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    tree = train_suffix_tree(docs.filter(~held_out))
    return score_with_tree(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        count_span_words(col("spans")).alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash_groups(docs, SHINGLE_WORDS, SIMHASH_RADIUS)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(
        ~is_held_out(CLASSIFIER_FOLDS)
    )
    return labels.select("doc_id", col(column).alias("label"))


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out(CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )
