"""Mix sources according to target weights, sampling each to its exact word budget.

A source whose budget exceeds its size is repeated for as many full epochs as fit. To fill the
remainder, its documents are ordered by hash and selected until their cumulative size reaches the
budget; the last document is truncated. The hash space is split into equal ranges so that a large
source is sorted in parallel: each task computes a running sum within its ranges, offset by the
totals of the preceding ranges. No Python UDFs are used, and only scalars are collected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnan,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from haulscope.llm.columns import span, unpack_row, pack_row, remove_spans, word_count
from haulscope.session import materialize, get_shuffle_partitions

_RANGES_PER_PARTITION = 4


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` per row.

    ``weights`` has ``source`` and ``weight`` columns. The total budget, ``share`` times the corpus
    word count, is split across sources by weight. Each ``target`` is capped at ``max_epochs`` times
    the source size, and the excess is redistributed to the other sources by weight. The words
    ``taken`` from a source, including repeats, sum to its rounded target. The same ``seed``
    produces the same mix on any cluster.

    Null and empty texts have size 0 and are never sampled. A null source is treated as a regular
    source. Sources without a positive weight are not sampled; if a source has several weights, the
    largest is used. Duplicate rows and rows with a null id count as documents. Other columns are
    ignored.
    """
    plan_df = _allocate_samples(docs, weights, share, max_epochs, seed)
    return plan_df.select(
        "doc_id", "origin.source", "size", "source_size", "target", "taken"
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the corpus described by :func:`plan_mix`, with one row per sampled document per epoch.

    Adds ``epoch`` (zero-based) and ``n_words`` to the columns of ``docs``, overwriting existing
    columns with those names. One text per source may be truncated to meet the budget.
    """
    size = col("size")
    taken = col("taken")
    epoch = col("epoch")
    samples = (
        _allocate_samples(docs, weights, share, max_epochs, seed)
        .filter(taken > 0)
        .withColumn(
            "epoch", explode(sequence(lit(0), expr("int((taken - 1) div size)")))
        )
    )
    n_words = least(size, taken - epoch * size)
    excess_spans = when(n_words < size, array(span(n_words, size)))
    text = remove_spans(col("row.text"), excess_spans)
    return unpack_row(samples, text=text, epoch=epoch, n_words=n_words)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` in round-robin order.

    Sources are sorted by code point, nulls last.
    """
    order = col("source").asc_nulls_last()
    sources = materialize(
        docs.select("source")
        .distinct()
        .repartitionByRange(order)
        .withColumn("part", spark_partition_id())
    )
    offset_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # The unpartitioned window only processes one row per shuffle partition.
    offsets = sources.groupBy("part").count()
    offsets = offsets.select(
        "part", zeroifnull(F.sum("count").over(offset_window)).alias("skip")
    )
    rank = (
        col("skip") + row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    )
    weight = get(
        lit([float(value) for value in cycle]), (rank % len(cycle)).cast("int")
    )
    return sources.join(broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


def _allocate_samples(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int, seed: int
) -> DataFrame:
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct("source").alias("origin")
    range_bits = (
        get_shuffle_partitions(docs.sparkSession) * _RANGES_PER_PARTITION - 1
    ).bit_length()
    rows = docs.select(
        "doc_id",
        source_key,
        word_count(col("text")).alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
        pack_row(),
    ).withColumn("range", shiftright("key", 64 - range_bits))

    ranges = materialize(
        rows.groupBy("origin", "range").agg(F.sum("size").alias("range_size"))
    )
    sources = ranges.groupBy("origin").agg(F.sum("range_size").alias("source_size"))
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    max_weights = valid_weights.groupBy(source_key).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(sources.join(max_weights, "origin", "left"))
    targets = _with_targets(sources, share, max_epochs)

    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    range_offset = F.sum("range_size").over(
        preceding.partitionBy("origin").orderBy("range")
    )
    row_offset = F.sum("size").over(
        preceding.partitionBy("origin", "range").orderBy("key", "doc_id", "size")
    )
    offsets = ranges.withColumn("range_start", zeroifnull(range_offset)).join(
        targets, "origin"
    )
    remaining = col("last_epoch_words") - col("range_start") - zeroifnull(row_offset)
    taken = col("whole_epochs") * col("size") + greatest(
        lit(0), least("size", remaining)
    )
    return rows.join(offsets, ["origin", "range"], "left").withColumn("taken", taken)


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Compute per-source targets by water-filling until no more sources reach their epoch cap."""
    weight = zeroifnull("weight")
    max_words = col("source_size") * max_epochs
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (max_words <= weight * words_per_weight)
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * share
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped

    return (
        sources.withColumn(
            "target", least(max_words.cast("double"), weight * words_per_weight)
        )
        .withColumn("budget", F.round("target").cast("long"))
        .selectExpr(
            "origin",
            "source_size",
            "target",
            "budget div greatest(source_size, 1) AS whole_epochs",
            "budget % greatest(source_size, 1) AS last_epoch_words",
        )
    )
