"""Score texts with a probabilistic suffix tree over words (Ron, Singer and Tishby, 1996).

A text's tokens are its ASCII-lowercased words followed by an end token. The end token is also
prepended to serve as the context of the first word.

The root is a unigram model with additive smoothing. Below the root, the tree grows one level per
pass over the training texts. A next token is *listed* for a context if it follows that context at
least ``min_count`` times, regardless of corpus size. A context is retained if its predictions
diverge from those of its suffix by more than their description cost. Listed tokens are smoothed
towards the suffix distribution, and unlisted tokens split the remaining mass in proportion to it,
so every state's probabilities sum to one. Each token is scored by its longest retained context.

Every level is a distributed table keyed by a 64-bit n-gram hash. Only the most frequent entries
are broadcast, along with a Bloom filter that rules out absent keys. All other entries are shuffled,
so broadcast size affects performance but never a score. Broadcast data is built on the executors
and collected in small partitions, and each broadcast is destroyed once the step that reads it ends.

Texts are tokenized once. N-grams are shuffled as packed blocks in passes ("waves") of at most about
one record per token, and each pass frees its disk space before the next. Every pass scans all
tokens, so a sample of token positions is used to estimate how many are needed after filtering.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    zeroifnull,
)

from haulscope.llm.keys import assign_buckets, group_keys
from haulscope.llm.parcels import SHUFFLE_BLOCK_SCHEMA, RecordShuffler
from haulscope.llm.scratch import ScratchSpace, stored, narrow_row_shuffle_cleanup
from haulscope.llm.tasks import most_frequent_condition, split_batches
from haulscope.llm.words import (
    TokenizedTexts,
    hash_strings_64,
    lengths_to_offsets,
    mix_bits,
)
from haulscope.operators.skew import MAX_SKEW_SAMPLES
from haulscope.session import (
    MAX_BROADCAST_BYTES,
    ROWS_PER_SLICE,
    get_setting,
    get_shuffle_partitions,
)

# A space is never a word, so it is safe to use as the end token.
_END_TOKEN_KEY = hash_strings_64(pa.array([" "]))

# Processing a chunk allocates many per-token arrays, so chunks are smaller than the default.
_CHUNK_BYTES = 1024 * 1024
_RECORDS_PER_BATCH = 2**19
_BUCKETS_PER_PARTITION = 4
_MIN_RESPONSES = 2**16

# N-gram lengths share a scoring pass while their combined requests per token stay within this.
_MAX_SHARED_PASS_REQUEST_RATE = 0.4

_MAX_BROADCAST_ENTRIES = 2**20
_FILTER_CELLS = 2**21

# Collecting copies each task result in full several times, so large results inflate heap usage.
_RESULT_BYTES = 256 * 1024

# A key's low bits select one of these three-bit masks to set in its Bloom filter cell.
_FILTER_SHIFTS = (
    mix_bits(mix_bits(np.arange(3 * 2**12, dtype=np.uint64))).reshape(3, -1) >> 58
)
_FILTER_BITS = np.bitwise_or.reduce(np.uint64(1) << _FILTER_SHIFTS)

_TOKEN_CHUNK_SCHEMA = (
    "first_row long, doc_ids array<long>, sizes array<long>, size long, hashes binary, "
    "codes binary, drawn array<array<long>>"
)
_SEQUENCE_SCHEMA = "key long, context long, suffix long, count long"
_CELL_RUN_SCHEMA = "bucket int, first long, bits binary"
_WEIGHT_COLUMNS = ("known", "lift", "gain")
_SUMS_SCHEMA = "row long, known double, lift double, gain double"

_WEIGHTS_FIELD = ("weights", "<f8", (len(_WEIGHT_COLUMNS),))
_KEY_DTYPE = np.dtype([("bucket", "<u4"), ("key", "<u8")])
_COUNT_DTYPE = np.dtype([("bucket", "<u4"), ("key", "<u8"), ("count", "<i8")])
_ENTRY_DTYPE = np.dtype([("bucket", "<u4"), ("key", "<u8"), _WEIGHTS_FIELD])
_RESPONSE_DTYPE = np.dtype([("bucket", "<u4"), ("row", "<i8"), _WEIGHTS_FIELD])

# A nonzero ``part`` marks a partial sum from the broadcast lookups. ``key`` holds its float bits.
_REQUEST_DTYPE = np.dtype(
    [("bucket", "<u4"), ("key", "<u8"), ("row", "<i8"), ("part", "u1")]
)


@dataclass(frozen=True)
class SuffixTree:
    """A trained model. ``weights`` holds the score contribution of each n-gram occurrence.

    ``lift`` is the log ratio of a token's root probability to that of an unknown token, and is
    null for ``length`` above one. ``gain`` is the contribution of the deeper levels. A retained
    context may have a second row, and both are summed. ``contexts`` holds the retained contexts,
    one DataFrame per length.
    """

    weights: DataFrame
    contexts: tuple[DataFrame, ...]
    train_tokens: int
    distinct_tokens: int
    additive: float

    def retained_contexts(self) -> list[int]:
        """Return the number of contexts of length 1, 2, ... that passed the divergence test."""
        return [level.count() for level in self.contexts]


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 3,
    additive: float = 0.1,
    prior_weight: float = 8.0,
) -> SuffixTree:
    """Train a tree on the ``text`` column, with contexts of up to ``max_depth`` tokens.

    Every n-gram with at least ``min_count`` occurrences is included in the divergence test.
    ``additive`` is added to every root count, including that of a single unknown token.
    ``prior_weight`` is the weight of the suffix distribution, in occurrences of the context.
    Duplicate rows are all counted, and null text is treated as empty. Empty input produces a model
    with an empty vocabulary.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        texts = docs.select(lit(None).alias("doc_id"), "text")
        chunks, num_tokens, sample = _tokenize_and_sample(scratch, texts, max_depth + 1)
        vocabulary = stored(_count_tokens(chunks, num_tokens))
        total, distinct = vocabulary.agg(
            zeroifnull(F.sum("count")), F.count("*")
        ).first()

        weights = vocabulary.withColumns(
            {
                "lift": F.log10(1 + col("count") / additive),
                "gain": lit(0.0),
                "length": lit(1),
            }
        )
        level = vocabulary.where(col("count") >= min_count)
        common_tokens = scratch.broadcast(_most_frequent_keys(level))
        level = level.withColumn(
            "probability",
            (col("count") + additive) / (total + additive * (distinct + 1)),
        )
        contexts = []
        while len(contexts) < max_depth and not level.isEmpty():
            length = len(contexts) + 2
            with ScratchSpace(spark) as level_scratch:
                *earlier_passes, last_pass = _count_level(
                    level_scratch,
                    chunks,
                    sample,
                    level,
                    common_tokens,
                    length,
                    total,
                    min_count,
                )
                ngrams = reduce(
                    DataFrame.union,
                    map(level_scratch.stored, earlier_passes),
                    last_pass,
                )
                hot_keys = _hot_keys(spark, reduce(_extend_keys, sample[1 - length :]))
                level, retained = _grow_level(
                    level_scratch, level, ngrams, hot_keys, prior_weight, log(total) / 2
                )
                level = stored(level)
            contexts.append(retained)
            for gains in (
                level.dropna(subset="gain").select("key", "count", "gain", lit(length)),
                retained.select("context", "seen", "unlisted_gain", lit(length - 1)),
            ):
                gains = gains.toDF("key", "count", "gain", "length")
                weights = weights.unionByName(gains, allowMissingColumns=True)
        return SuffixTree(weights, tuple(contexts), total, distinct, additive)


def score_with_tree(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    ``score`` is the text's log10 probability under the tree, and ``base_score`` under the root
    alone. ``n_known`` counts the tokens seen in training. Null or empty text is a single end token.
    Rows with a null or duplicate ID are scored independently. Other columns are ignored.
    """
    unknown_log_prob = -log10(
        tree.train_tokens / tree.additive + tree.distinct_tokens + 1
    )
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        chunks, num_tokens, sample = _tokenize_and_sample(
            scratch, docs, len(tree.contexts) + 1
        )
        texts = chunks.select("first_row", posexplode(arrays_zip("doc_ids", "sizes")))
        sums = texts.select(
            (col("first_row") + col("pos")).alias("row"),
            col("col.doc_ids").alias("doc_id"),
            (col("col.sizes") - 1).alias("n_tokens"),
        )
        for levels in _plan_scoring_passes(tree, sample):
            with ScratchSpace(spark) as pass_scratch:
                pass_sums = scratch.stored(
                    _sum_weights(pass_scratch, chunks, num_tokens, tree.weights, levels)
                )
            sums = sums.unionByName(pass_sums, allowMissingColumns=True)
        base_score = F.max("n_tokens") * unknown_log_prob + F.sum("lift")
        scores = sums.groupBy("row").agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            F.sum("known").cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.sum("gain")).alias("score"),
        )
        return stored(scores.drop("row"))


def _tokenize_and_sample(
    scratch: ScratchSpace, docs: DataFrame, longest: int
) -> tuple[DataFrame, int, np.ndarray]:
    """Return one row per chunk of texts, the total token count, and a bounded n-gram sample.

    The sample has one column per sampled position, holding the ``longest`` tokens that end there.
    It only guides partitioning and never affects a score. Chunks are materialized so that task
    retries cannot change row IDs.
    """
    sample_rate = 1 / get_setting(docs.sparkSession, ROWS_PER_SLICE)
    longest = max(longest, 1)
    row_id = monotonically_increasing_id().alias("row")
    texts = docs.select(col("doc_id").cast("long"), "text", row_id)
    chunks = scratch.stored(
        texts.mapInArrow(
            partial(_tokenize_chunks, sample_rate, longest), _TOKEN_CHUNK_SCHEMA
        )
    )
    num_tokens = chunks.agg(zeroifnull(F.sum("size"))).first()[0]
    subsample_rate = MAX_SKEW_SAMPLES / max(
        num_tokens * sample_rate * longest, MAX_SKEW_SAMPLES
    )
    sample = (
        chunks.select(explode("drawn").alias("tokens"))
        .sample(subsample_rate, seed=0)
        .toArrow()
    )
    return (
        chunks,
        num_tokens,
        _as_uint64(pc.list_flatten(sample["tokens"])).reshape(-1, longest).T,
    )


def _num_buckets(spark: SparkSession, records: float) -> int:
    return max(
        ceil(records / _RECORDS_PER_BATCH),
        get_shuffle_partitions(spark) * _BUCKETS_PER_PARTITION,
    )


def _estimate_fraction(sample_mask: np.ndarray) -> float:
    """Estimate the fraction of positions that match a condition, erring high for small samples."""
    return (sample_mask.sum() + 1) / (len(sample_mask) + 1)


def _num_result_partitions(num_bytes: int) -> int:
    """Return the number of partitions to use when collecting a result of ``num_bytes`` bytes."""
    return max(ceil(num_bytes / _RESULT_BYTES), 1)


def _count_tokens(chunks: DataFrame, num_tokens: int) -> DataFrame:
    """Return the ``key`` and ``count`` of each distinct token."""
    shuffler = RecordShuffler(
        _COUNT_DTYPE, _num_buckets(chunks.sparkSession, num_tokens)
    )
    blocks = chunks.mapInArrow(partial(_send_counts, shuffler), SHUFFLE_BLOCK_SCHEMA)
    return shuffler.deliver(blocks, _merge_counts, "key long, count long")


def _most_frequent_keys(tokens: DataFrame) -> np.ndarray:
    """Return the keys of the most frequent tokens in descending order of count."""
    is_common, num_common = most_frequent_condition(tokens, _MAX_BROADCAST_ENTRIES)
    order = desc("count"), "key"
    common = tokens.where(is_common).repartitionByRange(
        _num_result_partitions(8 * num_common), *order
    )
    with narrow_row_shuffle_cleanup(tokens.sparkSession):
        return _as_uint64(
            common.sortWithinPartitions(*order).select("key").toArrow()["key"]
        )


def _count_level(
    scratch: ScratchSpace,
    chunks: DataFrame,
    sample: np.ndarray,
    parents: DataFrame,
    common_tokens: Broadcast,
    length: int,
    num_tokens: int,
    min_count: int,
) -> Iterator[DataFrame]:
    """Yield each pass's frequent n-grams of ``length`` tokens, with their context and suffix keys.

    Shuffle size grows with n-gram length and the Bloom filter's hit rate, so the keys are split
    across enough passes that none shuffles more data than all bigrams would.
    """
    spark = chunks.sparkSession
    tokens = sample[-length:]
    parent_filter = _build_bloom_filter(parents, parents.count())
    contexts = reduce(_extend_keys, tokens[:-1])
    suffixes = reduce(_extend_keys, tokens[1:])
    hit_rate = _estimate_fraction(
        parent_filter.passes(contexts) & parent_filter.passes(suffixes)
    )
    num_passes = ceil(hit_rate * length / 2)
    record_dtype = np.dtype(
        [("bucket", "<u4"), ("count", "<u4"), ("codes", "<u8", (length,))]
    )
    shuffler = RecordShuffler(
        record_dtype, _num_buckets(spark, hit_rate * num_tokens / num_passes)
    )
    cells = scratch.broadcast(parent_filter.cells)
    send = partial(_send_sequences, shuffler, cells, common_tokens, length)
    for pass_index in range(num_passes):
        blocks = chunks.mapInArrow(
            partial(send, pass_index, num_passes), SHUFFLE_BLOCK_SCHEMA
        )
        yield shuffler.deliver(
            blocks, partial(_keep_frequent, common_tokens, min_count), _SEQUENCE_SCHEMA
        )


def _grow_level(
    scratch: ScratchSpace,
    parents: DataFrame,
    ngrams: DataFrame,
    hot_keys: DataFrame,
    prior_weight: float,
    token_cost: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the next level and the ``parents`` retained as contexts.

    A context is retained if its divergence exceeds ``token_cost`` nats per listed token. It adds
    its ``unlisted_gain`` at every occurrence, and a listed n-gram's ``gain`` cancels that term.
    This makes a text's score a plain sum over its n-grams.
    """
    count = col("count")
    context_count = col("seen")
    expected = col("expected")
    suffixes = parents.select("key", "probability").toDF("suffix", "expected")
    listed = scratch.stored(_salted_join(ngrams, suffixes, hot_keys, "suffix", "inner"))
    context_stats = listed.groupBy("context").agg(
        F.count("*").alias("tokens"),
        F.sum(count).alias("count"),
        F.sum(expected).alias("expected"),
        F.sum(count * F.log(count / expected)).alias("surprise"),
    )

    # Kullback-Leibler divergence, treating all unlisted tokens as a single outcome.
    unlisted_count = context_count - count
    unlisted_expected = greatest(1 - expected, lit(float(np.finfo(float).eps)))
    divergence = col("surprise") - count * F.log(context_count)
    divergence += unlisted_count * F.log(
        greatest(unlisted_count, lit(1)) / context_count / unlisted_expected
    )
    backoff_weight = (unlisted_count / unlisted_expected + prior_weight) / (
        context_count + prior_weight
    )
    retained = stored(
        context_stats.join(
            parents.select("key", "count").toDF("context", "seen"), "context"
        )
        .where(divergence > token_cost * col("tokens"))
        .select("context", "seen", F.log10(backoff_weight).alias("unlisted_gain"))
    )

    smoothed = (count + prior_weight * expected) / (context_count + prior_weight)
    level = _salted_join(listed, retained, hot_keys, "context", "left").select(
        "key",
        "count",
        coalesce(smoothed, expected).alias("probability"),
        (F.log10(smoothed / expected) - col("unlisted_gain")).alias("gain"),
    )
    return level, retained


def _hot_keys(spark: SparkSession, sampled_keys: np.ndarray) -> DataFrame:
    """Return the keys sampled more than once, with their sample counts as ``salts``."""
    keys, salts = np.unique(sampled_keys.view(np.int64), return_counts=True)
    return spark.createDataFrame(
        pa.table({"key": keys[salts > 1], "salts": salts[salts > 1]})
    )


def _salted_join(
    ngrams: DataFrame, lookup: DataFrame, hot_keys: DataFrame, on: str, how: str
) -> DataFrame:
    """Join on the hash column ``on``, salting ``hot_keys`` to reduce skew, then drop that column.

    The salt is XORed into the join key because Spark sorts by one number much faster than by two.
    """
    hot_keys, salts = broadcast(hot_keys.toDF(on, "salts")), coalesce("salts", lit(1))
    salted_ngrams, replicated_lookup = (
        df.join(hot_keys, on, "left")
        .withColumn("salt", salt)
        .withColumn(on, col(on).bitwiseXOR(col("salt")))
        .drop("salt", "salts")
        for df, salt in (
            (ngrams, pmod("key", salts)),
            (lookup, explode(sequence(lit(0), salts - 1))),
        )
    )
    return salted_ngrams.join(replicated_lookup, on, how).drop(on)


@dataclass(frozen=True)
class _NgramLevel:
    """The scoring plan for n-grams of length ``tokens``, of which the model has ``entries``.

    ``head`` and ``cells`` are the lookup table and Bloom filter to broadcast. ``share`` is the
    estimated fraction of positions that still need a shuffled lookup request.
    """

    tokens: int
    entries: int
    head: DataFrame
    cells: np.ndarray
    share: float


def _plan_scoring_passes(
    tree: SuffixTree, sample: np.ndarray
) -> Iterator[list[_NgramLevel]]:
    """Yield the n-gram levels to score in each pass. Levels with few requests share a pass.

    Each broadcast lookup holds the entries that are frequent in training or appear in the
    ``sample`` of texts to score. Sampled keys missing from the tree get zero weight. This prevents
    bucket skew from n-grams that are frequent only in the texts being scored.
    """
    spark, levels = tree.weights.sparkSession, []
    is_common, _ = most_frequent_condition(tree.weights, _MAX_BROADCAST_ENTRIES)
    count_rows = (
        tree.weights.groupBy("length").agg(F.count("*"), count_if(is_common)).collect()
    )
    counts_by_length = {length: counts for length, *counts in count_rows}
    for length in range(1, len(sample) + 1):
        keys = reduce(_extend_keys, sample[-length:])
        weights = tree.weights.where(col("length") == length)
        num_entries, num_common = counts_by_length.get(length, (0, 0))
        sampled_keys = spark.createDataFrame(
            pa.table({"key": np.unique(keys).view(np.int64)})
        )
        sampled_weights = weights.join(broadcast(sampled_keys), "key", "semi")
        lookup = (
            weights.where(is_common)
            .unionByName(sampled_weights.where(~is_common))
            .unionByName(sampled_keys, allowMissingColumns=True)
            .repartition(_num_result_partitions(24 * (num_common + len(keys))), "key")
            .groupBy("key")
            .agg(F.sum("lift").alias("lift"), F.sum("gain").alias("gain"))
        )
        if length > 1:
            bloom_filter = _build_bloom_filter(weights, num_entries)
        else:
            # Nearly every unigram is in the vocabulary, so a real filter would reject very few.
            num_entries = tree.distinct_tokens
            bloom_filter = _BloomFilter(np.uint64([2**64 - 1]))
        common_keys = _as_uint64(
            sampled_weights.where(is_common).select("key").toArrow()["key"]
        )
        request_rate = _estimate_fraction(
            bloom_filter.passes(keys) & ~np.isin(keys, common_keys)
        )
        if (
            levels
            and request_rate + sum(level.share for level in levels)
            > _MAX_SHARED_PASS_REQUEST_RATE
        ):
            yield levels
            levels = []
        levels.append(
            _NgramLevel(length, num_entries, lookup, bloom_filter.cells, request_rate)
        )
    yield levels


def _sum_weights(
    scratch: ScratchSpace,
    chunks: DataFrame,
    num_tokens: int,
    weights: DataFrame,
    wave: list[_NgramLevel],
) -> DataFrame:
    """Sum ``weights`` over each text's n-grams for the levels in ``wave``."""
    with narrow_row_shuffle_cleanup(chunks.sparkSession):
        lookups = {
            level.tokens: scratch.broadcast(level.head.toArrow()) for level in wave
        }
    cells = {level.tokens: scratch.broadcast(level.cells) for level in wave}
    weights = weights.where(col("length").isin([level.tokens for level in wave]))
    num_requests = num_tokens * sum(level.share for level in wave)
    num_buckets = _num_buckets(
        chunks.sparkSession, num_requests + sum(level.entries for level in wave)
    )
    request_shuffler = RecordShuffler(_REQUEST_DTYPE, num_buckets)
    entry_shuffler = RecordShuffler(_ENTRY_DTYPE, num_buckets)
    # Every request bucket writes to every response bucket, so too many would produce tiny blocks.
    response_shuffler = RecordShuffler(
        _RESPONSE_DTYPE, min(num_buckets, int(num_requests // _MIN_RESPONSES) + 1)
    )
    responses = request_shuffler.deliver_with(
        chunks.mapInArrow(
            partial(_send_requests, request_shuffler, lookups, cells),
            SHUFFLE_BLOCK_SCHEMA,
        ),
        entry_shuffler,
        weights.select("key", "lift", "gain").mapInArrow(
            partial(_send_entries, entry_shuffler), SHUFFLE_BLOCK_SCHEMA
        ),
        partial(_answer, response_shuffler),
        SHUFFLE_BLOCK_SCHEMA,
    )
    return response_shuffler.deliver(responses, _sum_responses, _SUMS_SCHEMA)


def _as_uint64(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _extend_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending each token to its context."""
    return mix_bits(contexts) + tokens


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter over a table's keys. No false negatives; false positives rise as it fills."""

    cells: np.ndarray

    def passes(self, keys: np.ndarray) -> np.ndarray:
        masks = _bloom_masks(keys)
        return self.cells.take(assign_buckets(keys, len(self.cells))) & masks == masks


def _build_bloom_filter(df: DataFrame, num_keys: int) -> _BloomFilter:
    max_cells = get_setting(df.sparkSession, MAX_BROADCAST_BYTES) // 8
    cells = np.zeros(max(min(num_keys, max_cells, _FILTER_CELLS), 1), np.uint64)
    num_partitions = _num_result_partitions(cells.nbytes)
    shuffler = RecordShuffler(
        _KEY_DTYPE,
        num_partitions * (num_keys // (num_partitions * _RECORDS_PER_BATCH) + 1),
    )
    blocks = df.select("key").mapInArrow(
        partial(_send_keys, shuffler), SHUFFLE_BLOCK_SCHEMA
    )
    runs = shuffler.deliver(
        blocks, partial(_build_filter_cells, len(cells)), _CELL_RUN_SCHEMA
    )
    with narrow_row_shuffle_cleanup(df.sparkSession):
        runs = runs.repartitionById(num_partitions, "bucket").toArrow()
    for start, bits in zip(runs["first"].to_pylist(), runs["bits"]):
        run = np.frombuffer(bits.as_buffer(), "<u8")
        cells[start : start + len(run)] |= run
    return _BloomFilter(cells)


def _bloom_masks(keys: np.ndarray) -> np.ndarray:
    return _FILTER_BITS.take(keys.view(np.int64) & len(_FILTER_BITS) - 1)


def _send_keys(
    post: RecordShuffler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_bucketed_records(batch: pa.RecordBatch) -> np.ndarray:
        keys = _as_uint64(batch["key"])
        records = np.empty(len(batch), _KEY_DTYPE)
        records["bucket"], records["key"] = assign_buckets(keys, post.buckets), keys
        return records

    return _send_coalesced(post, map(to_bucketed_records, batches))


def _build_filter_cells(cells: int, records: np.ndarray) -> pa.RecordBatch:
    """Build the run of cells for one bucket's key range. Adjacent runs may overlap by one cell."""
    keys = records["key"].copy()
    cell_indices = assign_buckets(keys, cells)
    start = cell_indices.min()
    run = np.zeros(cell_indices.max() - start + 1, "<u8")
    np.bitwise_or.at(run, cell_indices - start, _bloom_masks(keys))
    bucket = records["bucket"][:1].astype(np.int32)
    return pa.record_batch(
        {"bucket": bucket, "first": [start], "bits": [run.tobytes()]}
    )


class _TokenChunk:
    """The tokens of a chunk of consecutive texts, with an end token prepended to each text."""

    def __init__(self, row: pa.StructScalar):
        self.sizes = row["sizes"].values.to_numpy()
        self.hashes = np.frombuffer(row["hashes"].as_py(), "<u8")
        codes = np.frombuffer(
            row["codes"].as_buffer(), np.min_scalar_type(len(self.hashes))
        )
        self.codes = codes.astype(np.intp)
        self.offsets = lengths_to_offsets(self.sizes)
        self.rows = row["first_row"].as_py() + np.arange(len(self.sizes))

    def follows(self, tokens: int) -> np.ndarray:
        """Return a mask of positions preceded by at least ``tokens`` tokens of the same text."""
        has_context = np.ones(len(self.codes) + tokens, bool)
        has_context[self.offsets[:-1, None] + np.arange(tokens)] = False
        return has_context[: len(self.codes)]

    def sequences(self, longest: int) -> list[np.ndarray]:
        """Return the keys of the n-grams ending at each position, for n from 1 to ``longest``.

        A key is invalid where its n-gram would cross a text boundary.
        """
        keys = [self.hashes.take(self.codes)]
        while len(keys) < longest:
            keys.append(_extend_keys(np.roll(keys[-1], 1), keys[0]))
        return keys


def _tokenize_chunks(
    share: float, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES):
        words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
        hashes = np.append(hash_strings_64(words.vocabulary), _END_TOKEN_KEY)
        sizes = words.lengths + 2
        codes = words.codes.astype(np.min_scalar_type(len(hashes)))
        codes = np.insert(codes, words.offsets.repeat(2)[1:-1], len(words.vocabulary))
        rng = np.random.default_rng(batch["row"][0].as_py())
        positions = rng.integers(len(codes), size=(rng.binomial(len(codes), share), 1))
        sample = hashes[
            codes.take(positions + np.arange(1 - longest, 1), mode="wrap")
        ].view(np.int64)
        yield pa.record_batch(
            {
                "first_row": batch["row"][:1],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "sizes": [sizes],
                "size": [len(codes)],
                "hashes": [hashes.tobytes()],
                "codes": [codes.tobytes()],
                "drawn": pa.array([sample.tolist()], pa.list_(pa.list_(pa.int64()))),
            }
        )


def _iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenChunk]:
    return (_TokenChunk(row) for batch in batches for row in batch.to_struct_array())


def _coalesce_arrays(
    parts: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate ``parts`` column by column into batches large enough to fill shuffle blocks."""
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(len(first_column) for first_column, *_ in buffer) >= _RECORDS_PER_BATCH:
            columns, buffer = [*map(np.concatenate, zip(*buffer))], []
            yield columns
    if buffer:
        yield [*map(np.concatenate, zip(*buffer))]


def _token_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        (chunk.hashes, np.bincount(chunk.codes[chunk.follows(1)]))
        for chunk in _iter_token_chunks(batches)
    )


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total count for each distinct key."""
    order, offsets = group_keys(keys)
    return order.take(offsets[:-1]), np.add.reduceat(counts[order], offsets[:-1])


def _send_counts(
    post: RecordShuffler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, counts in _coalesce_arrays(_token_counts(batches)):
        unique_indices, counts = _sum_counts_by_key(keys, counts)
        records = np.empty(len(unique_indices), _COUNT_DTYPE)
        records["key"], records["count"] = keys[unique_indices], counts
        records["bucket"] = assign_buckets(mix_bits(records["key"]), post.buckets)
        yield post.send(records)


def _merge_counts(records: np.ndarray) -> pa.RecordBatch:
    unique_indices, counts = _sum_counts_by_key(records["key"].copy(), records["count"])
    return pa.record_batch(
        {"key": records["key"][unique_indices].view(np.int64), "count": counts}
    )


def _send_sequences(
    post: RecordShuffler,
    cells: Broadcast,
    common_tokens: Broadcast,
    length: int,
    wave: int,
    waves: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit partial counts of the candidate n-grams assigned to pass ``wave`` of ``waves``.

    Common tokens are encoded as frequency ranks, which compress well, and the rest as hashes.
    """
    parent_filter = _BloomFilter(cells.value)
    common_index = pd.Index(common_tokens.value)

    def find_candidates(chunk: _TokenChunk) -> tuple[np.ndarray, np.ndarray]:
        ngram_keys = chunk.sequences(length - 1)
        tokens = ngram_keys[0]
        parent_keys = ngram_keys[-1]
        in_filter = (
            parent_filter.passes(parent_keys)
            if length > 2
            else parent_filter.passes(chunk.hashes)[chunk.codes]
        )
        # Apriori pruning: an n-gram can only be frequent if both its prefix and its suffix are.
        positions = np.flatnonzero(
            in_filter & np.roll(in_filter, 1) & chunk.follows(length - 1)
        )
        keys = _extend_keys(parent_keys.take(positions - 1), tokens.take(positions))
        if waves > 1:
            pass_indices = np.flatnonzero(assign_buckets(keys << 32, waves) == wave)
            positions, keys = positions[pass_indices], keys[pass_indices]
        codes = np.stack(
            [chunk.codes.take(positions - lag) for lag in reversed(range(length))], 1
        )
        is_used = np.zeros(len(chunk.hashes), bool)
        is_used[codes] = True
        encoded = chunk.hashes.copy()
        used_codes = np.flatnonzero(is_used)
        ranks = common_index.get_indexer(encoded[used_codes])
        encoded[used_codes[ranks >= 0]] = ranks[ranks >= 0]
        return keys, encoded.take(codes)

    for keys, codes in _coalesce_arrays(
        map(find_candidates, _iter_token_chunks(batches))
    ):
        order, offsets = group_keys(keys)
        unique_indices = order.take(offsets[:-1])
        records = np.empty(len(unique_indices), post.layout)
        records["bucket"] = assign_buckets(keys.take(unique_indices), post.buckets)
        records["count"], records["codes"] = np.diff(offsets), codes.take(
            unique_indices, axis=0
        )
        yield post.send(records)


def _keep_frequent(
    common_tokens: Broadcast, min_count: int, records: np.ndarray
) -> pa.RecordBatch:
    common = common_tokens.value
    tokens = records["codes"].T.copy()
    if len(common):
        tokens = np.where(
            tokens < len(common), common.take(tokens.view("i8"), mode="clip"), tokens
        )
    unique_indices, counts = _sum_counts_by_key(
        reduce(_extend_keys, tokens), records["count"].astype("i8")
    )
    frequent = np.flatnonzero(counts >= min_count)
    tokens = tokens.take(unique_indices[frequent], axis=1)
    return pa.record_batch(
        {
            "key": reduce(_extend_keys, tokens).view(np.int64),
            "context": reduce(_extend_keys, tokens[:-1]).view(np.int64),
            "suffix": reduce(_extend_keys, tokens[1:]).view(np.int64),
            "count": counts[frequent],
        }
    )


def _entries(weights: pa.Table | pa.RecordBatch) -> np.ndarray:
    entries = np.zeros(len(weights), _ENTRY_DTYPE)
    entries["key"] = _as_uint64(weights["key"])
    lift, gain = weights["lift"], weights["gain"]
    entries["weights"] = np.column_stack(
        [lift.is_valid(), lift.fill_null(0), gain.fill_null(0)]
    )
    return entries


def _send_entries(
    post: RecordShuffler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_bucketed_records(batch: pa.RecordBatch) -> np.ndarray:
        entries = _entries(batch)
        entries["bucket"] = assign_buckets(entries["key"], post.buckets)
        return entries

    return _send_coalesced(post, map(to_bucketed_records, batches))


def _send_coalesced(
    post: RecordShuffler, parts: Iterable[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    # Concatenate raw bytes, since NumPy copies structured arrays field by field, far more slowly.
    for (records,) in _coalesce_arrays(
        (part.view(f"V{part.itemsize}"),) for part in parts
    ):
        yield post.send(records.view(post.layout))


def _send_requests(
    post: RecordShuffler,
    entries: dict[int, Broadcast],
    cells: dict[int, Broadcast],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a request for each n-gram that passes the Bloom filter but misses the broadcast lookup.

    Each text's partial sums from the broadcast lookups use the same shuffle, avoiding another pass.
    """
    lookups = {
        length: _BroadcastLookup(entries[length].value, cells[length].value)
        for length in entries
    }

    def build_requests(chunk: _TokenChunk) -> Iterator[np.ndarray]:
        ngram_keys = chunk.sequences(max(lookups))
        row_ids = chunk.rows.repeat(chunk.sizes)
        sums = np.zeros((len(chunk.rows), len(_WEIGHT_COLUMNS)))
        for length, lookup in lookups.items():
            keys = ngram_keys[length - 1]
            # Skip the leading end token: the trailing one already contributes its context gain.
            is_scored = chunk.follows(max(length - 1, 1))
            if length == 1:
                positions = np.flatnonzero(is_scored)
                entry_indices = lookup.keys.get_indexer(chunk.hashes).take(
                    chunk.codes[is_scored]
                )
            else:
                positions = np.flatnonzero(is_scored & lookup.present.passes(keys))
                entry_indices = lookup.keys.get_indexer(keys.take(positions))
            bounds = np.searchsorted(positions, chunk.offsets)
            text_indices = np.flatnonzero(np.diff(bounds))
            weights = lookup.weights.take(entry_indices, axis=0)
            sums[text_indices] += np.add.reduceat(weights, bounds[text_indices])
            miss_positions = positions.take(np.flatnonzero(entry_indices < 0))
            records = np.zeros(len(miss_positions), _REQUEST_DTYPE)
            records["key"], records["row"] = (
                keys[miss_positions],
                row_ids[miss_positions],
            )
            records["bucket"] = assign_buckets(records["key"], post.buckets)
            yield records
        records = np.zeros(sums.T.shape, _REQUEST_DTYPE)
        records["key"], records["row"] = sums.T.view(np.uint64), chunk.rows
        records["part"] = np.arange(len(_WEIGHT_COLUMNS))[:, None] + 1
        records["bucket"] = _text_buckets(chunk.rows, post)
        yield records.ravel()

    return _send_coalesced(
        post,
        (
            part
            for chunk in _iter_token_chunks(batches)
            for part in build_requests(chunk)
        ),
    )


def _text_buckets(row_ids: np.ndarray, post: RecordShuffler) -> np.ndarray:
    return assign_buckets(mix_bits(row_ids.view(np.uint64)), post.buckets)


class _BroadcastLookup:
    """A task-local lookup for one n-gram length. Misses map to the last ``weights`` row (zeros)."""

    def __init__(self, table: pa.Table, cells: np.ndarray):
        entries = _entries(table)
        self.present = _BloomFilter(cells)
        self.keys = pd.Index(entries["key"].copy())
        self.weights = np.vstack([entries["weights"], np.zeros(len(_WEIGHT_COLUMNS))])


def _answer(
    post: RecordShuffler, questions: np.ndarray, entries: np.ndarray
) -> pa.RecordBatch:
    keys, weights = _sum_weights_by_label(entries["key"].copy(), entries["weights"])
    entry_indices = pd.Index(keys).get_indexer(questions["key"].copy())
    entry_indices[questions["part"] > 0] = len(keys)
    matched = np.flatnonzero(entry_indices >= 0)
    weights = np.vstack([weights, np.zeros(len(_WEIGHT_COLUMNS))]).take(
        entry_indices[matched], axis=0
    )
    questions = questions.take(matched)
    sum_indices = np.flatnonzero(questions["part"])
    weights[sum_indices, questions["part"][sum_indices] - 1] = questions["key"][
        sum_indices
    ].view(float)
    row_ids, weights = _sum_weights_by_label(questions["row"].copy(), weights)
    records = np.empty(len(row_ids), post.layout)
    records["bucket"] = _text_buckets(row_ids, post)
    records["row"], records["weights"] = row_ids, weights
    return post.send(records)


def _sum_responses(answers: np.ndarray) -> pa.RecordBatch:
    row_ids, weights = _sum_weights_by_label(answers["row"].copy(), answers["weights"])
    return pa.record_batch(
        {"row": row_ids, **dict(zip(_WEIGHT_COLUMNS, weights.T.copy()))}
    )


def _sum_weights_by_label(
    labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct labels and the sum of the ``weights`` rows for each."""
    label_codes, labels = pd.factorize(labels)
    sums = [np.bincount(label_codes, column) for column in weights.T]
    return labels, np.stack(sums, axis=1, dtype=float)
