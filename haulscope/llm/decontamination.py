"""Detect benchmark contamination in training text and remove the matching spans or documents.

The benchmark's normalised word n-grams are broadcast as a hash set. Every document n-gram probes
the set map-side, and hash matches are verified by comparing the words. As a result, only matches
are shuffled and no Python runs in the tasks. The set's size is estimated first. If it is too large
to broadcast, it is split into chunks that fit, and the corpus is scanned once per chunk.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from haulscope.llm.columns import (
    ASCII_NON_ALPHANUMERIC,
    lower_ascii,
    span,
    unpack_row,
    pack_row,
    remove_spans,
    word_count,
    split_words,
)
from haulscope.operators.skew import Lookup, materialize_and_estimate_size
from haulscope.session import materialize


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the contaminated word ``spans`` and the sorted ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. Each item is split into n-grams of ``window`` words;
    a shorter item forms a single n-gram. A word is contaminated if any matching n-gram covers it.

    Each row of ``docs`` yields one row based on its own text, even if its id is null or duplicated.
    Null and empty texts have no words in either input. Duplicate items count once, and an item with
    a null id still matches but is omitted from ``item_ids``. Other columns are ignored.
    """
    keyed_df = docs.select(
        "doc_id",
        word_count(col("text"), ASCII_NON_ALPHANUMERIC).alias("n_words"),
        _document_key(),
    )
    return (
        _find_matches(docs, benchmark, window)
        .attach(keyed_df)
        .select(
            "doc_id",
            "n_words",
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving the rest unchanged."""
    keyed_df = docs.select(pack_row(), _document_key())
    return (
        _find_matches(docs, benchmark, window)
        .attach(keyed_df, "left_anti", ["identity"])
        .select("row.*")
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove the words flagged by :func:`find_contamination`, keeping all rows and columns."""
    keyed_df = docs.select(pack_row(), _document_key())
    joined_df = _find_matches(docs, benchmark, window).attach(
        keyed_df, "left", ["identity"]
    )
    text = remove_spans(col("row.text"), col("spans"), ASCII_NON_ALPHANUMERIC)
    return unpack_row(joined_df, text=text)


def _document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")


def _normalised_words() -> Column:
    return split_words(lower_ascii(col("text")), ASCII_NON_ALPHANUMERIC).alias("words")


def _windows(df: DataFrame) -> DataFrame:
    """Explode ``words`` into n-grams of size ``length``, adding ``start`` and ``window``."""
    last_start = size("words") - col("length")
    starts = when(last_start >= 0, sequence(lit(0), last_start))
    return df.withColumn("start", explode(starts)).withColumn(
        "window", F.slice("words", col("start") + 1, col("length"))
    )


def _find_matches(docs: DataFrame, benchmark: DataFrame, window: int) -> Lookup:
    """Return ``spans`` and ``item_ids`` for contaminated documents, keyed by ``identity``."""
    items = benchmark.select("item_id", _normalised_words())
    benchmark_ngrams, num_chunks = materialize_and_estimate_size(
        _windows(items.withColumn("length", least(size("words"), lit(window))))
        .filter(col("length") > 0)
        .groupBy(col("window").alias("passage"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("hash", xxhash64("passage"))
    )
    lengths = benchmark_ngrams.agg(collect_set(size("passage"))).first()[0]
    doc_ngrams = _windows(
        docs.select(_document_key(), _normalised_words()).withColumn(
            "length", explode(lit(sorted(lengths)).cast("array<int>"))
        )
    )

    def match_chunk(chunk: int) -> DataFrame:
        hash_set = broadcast(
            benchmark_ngrams.filter(pmod("hash", lit(num_chunks)) == chunk)
        )
        # An equality predicate would become part of the join key, copying the words on every probe.
        words_match = array_contains(array("passage"), col("window"))
        matches = doc_ngrams.join(
            hash_set, (xxhash64("window") == col("hash")) & words_match
        )
        matches = matches.select("identity", "start", "length", "item_ids")
        return matches if num_chunks == 1 else materialize(matches)

    def collect_union(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    positions = sequence("start", col("start") + col("length") - 1)
    doc_matches = (
        reduce(DataFrame.union, map(match_chunk, range(num_chunks)))
        .groupBy("identity")
        .agg(
            collect_union(positions).alias("hit"),
            collect_union(col("item_ids")).alias("item_ids"),
        )
    )
    spans = _consecutive_runs(col("hit")).alias("spans")
    return Lookup(doc_matches.select("identity", spans, "item_ids"), ["identity"])


def _consecutive_runs(positions: Column) -> Column:
    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~get(positions, i + step).eqNullSafe(pos + step)
        )

    return zip_with(
        find_boundaries(-1), find_boundaries(1), lambda a, b: span(a, b + 1)
    )
