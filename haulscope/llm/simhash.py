"""Group near-duplicates by SimHash (Charikar, 2002), using an exact, tiled Hamming distance search.

Fingerprints are deduplicated first, so any number of exact duplicates costs one comparison. The
distinct ones are partitioned into tiles of one population count (popcount) each. The Hamming
distance between two fingerprints is at least the difference of their popcounts, so only tiles
whose popcounts lie within the radius are joined. Each pair of tiles is compared by XOR and bit
count, and emits a spanning forest instead of all its edges.

That comparison is quadratic. A corpus with several times ``bucket_size`` fingerprints is therefore
split into buckets first (the ``pool`` column), and tiles are compared only within a bucket. No
edge is lost: fingerprints within the radius agree in at least one of ``radius + 1`` disjoint bit
bands, and each band has its own buckets.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from haulscope.llm.columns import pack_row
from haulscope.llm.tasks import chunk_slices
from haulscope.llm.words import (
    TokenizedTexts,
    as_bytes,
    indices_within_runs,
    lengths_to_offsets,
)
from haulscope.operators.graph import connected_components
from haulscope.operators.skew import Lookup
from haulscope.session import (
    materialize,
    materialize_with_metric,
    get_shuffle_partitions,
)

TILE_SIZE = 4096
BUCKET_SIZE = 2**16

_SEED = 42

# Number of distances computed at once, small enough to fit in the CPU cache.
_CELLS_PER_STRIP = 2**16
_MAX_PENDING_EDGES = 2**20


def simhash_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    radius: int = 3,
    tile_size: int = TILE_SIZE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``radius`` bits.
    ``component_id`` is the smallest ``doc_id`` in the connected component. ``tile_size`` and
    ``bucket_size`` only control how the work is partitioned.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. A row with a null id still connects other rows but cannot supply a ``component_id``,
    which is null if every id in the component is null. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_size).alias("fingerprint"))
    )
    members = materialize(
        _assign_components(fingerprints, "doc_id", radius, tile_size, bucket_size)
    )
    components = members.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("size")
    )
    labeled_members = Lookup(components.filter("size > 1"), ["root"]).attach(
        members, "inner"
    )
    return (
        Lookup(labeled_members.select("fingerprint", "component_id"), ["fingerprint"])
        .attach(fingerprints)
        .select(
            "doc_id",
            "fingerprint",
            coalesce("component_id", "doc_id").alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 3
) -> DataFrame:
    """Return the document with the smallest id in each :func:`simhash_groups` group, unchanged.

    Rows that share an id are each evaluated on their own text, and duplicate rows are kept once.
    If the smallest id has several texts in one group, the text hash breaks the tie. Rows with a
    null id are excluded from matching and pass through.
    """
    has_id = col("doc_id").isNotNull()
    row_key = when(has_id, struct("doc_id", xxhash64("text"))).alias("identity")
    fingerprints = docs.select(
        row_key, simhash("text", shingle_size).alias("fingerprint")
    )
    members = _assign_components(
        fingerprints, "identity", radius, TILE_SIZE, BUCKET_SIZE
    )
    canonical_keys = materialize(
        members.groupBy("root").agg(F.min("first_id").alias("identity"))
    )
    dedup_window = Window.partitionBy("identity").orderBy("identity")
    return (
        docs.filter(has_id)
        .select(row_key, pack_row())
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .join(canonical_keys, "identity", "left_semi")
        .select("row.*")
        .union(docs.filter(~has_id))
    )


def simhash(text: Column | str, shingle_size: int = 3) -> Column:
    """Compute a 64-bit SimHash by strict bitwise majority over the XXH64 of the text's shingles.

    A shingle is ``shingle_size`` ASCII-lowercased words joined by spaces. A shorter text forms a
    single shingle.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in chunk_slices(texts):
            fingerprints[chunk] = _compute_fingerprints(
                TokenizedTexts.of(pc.ascii_lower(texts[chunk])), shingle_size
            )
        return pa.array(fingerprints)

    return fingerprint(text)


def _compute_fingerprints(words: TokenizedTexts, shingle_size: int) -> np.ndarray:
    starts = np.flatnonzero((words.remaining >= shingle_size) | (words.positions == 0))
    sizes = np.minimum(words.remaining[starts], shingle_size)
    shingle_words = words.vocabulary.take(
        words.codes[np.repeat(starts, sizes) + indices_within_runs(sizes)]
    )
    shingles = pa.LargeListArray.from_arrays(lengths_to_offsets(sizes), shingle_words)
    shingle_bytes = as_bytes(
        pc.binary_join(shingles, pa.scalar(" ", shingle_words.type))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingle_bytes, repeat(_SEED)),
        "<u8",
        len(shingle_bytes),
    )

    # Count bit votes per byte value, which takes 8 passes instead of 64.
    num_texts = len(words.lengths)
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bin_offsets = words.owners[starts] * 256
    vote_margins = [
        np.bincount(bin_offsets + byte, minlength=num_texts * 256).reshape(
            num_texts, 256
        )
        @ (2.0 * bits - 1)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(np.hstack(vote_margins) > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _assign_components(
    fingerprints: DataFrame,
    id_column: str,
    radius: int,
    tile_size: int,
    bucket_size: int,
) -> DataFrame:
    """Return each distinct ``fingerprint`` with ``first_id``, ``copies`` and component ``root``."""
    distinct, num_distinct = materialize_with_metric(
        fingerprints.groupBy("fingerprint").agg(
            F.min(id_column).alias("first_id"), count("*").alias("copies")
        ),
        count("*"),
    )
    bucketed = distinct.select(
        "fingerprint",
        _candidate_buckets(num_distinct, radius, bucket_size).alias("pool"),
    )
    roots = connected_components(_build_edges(bucketed, radius, tile_size))
    return distinct.join(roots, col("fingerprint") == col("node"), "left").select(
        *distinct.columns, coalesce("component", "fingerprint").alias("root")
    )


def _candidate_buckets(num_distinct: int, radius: int, bucket_size: int) -> Column:
    """Emit one row per bucket of a fingerprint. Use one bucket if banding saves no comparisons."""
    num_bands = radius + 1
    band_width = min(64 // num_bands, ceil(log2(max(num_distinct / bucket_size, 1))))
    if 2**band_width <= num_bands:
        return lit(0)
    bucket_ids = (
        shiftrightunsigned("fingerprint", band * band_width).bitwiseAND(
            2**band_width - 1
        )
        * num_bands
        + band
        for band in range(num_bands)
    )
    return explode(array(*bucket_ids))


def _build_edges(bucketed: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Build edges that give the same connected components as all pairs within the radius."""
    with_popcount = bucketed.withColumn("ones", bit_count("fingerprint"))
    tile_counts = Lookup(
        with_popcount.groupBy("pool", "ones").agg(
            F.ceil(count("*") / tile_size).alias("tiles")
        ),
        ["pool", "ones"],
    )
    tiles = materialize(
        tile_counts.attach(with_popcount, "inner")
        .groupBy("pool", "ones", pmod(xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(collect_list("fingerprint").alias("prints"))
    )
    probe_tiles = tiles.select(
        "pool",
        struct("ones", "tile").alias("visitor"),
        col("prints").alias("visitors"),
        explode(sequence("ones", col("ones") + radius)).alias("ones"),
    )
    return (
        tile_counts.attach(probe_tiles, "inner")
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .filter(col("visitor") <= struct("ones", "tile"))
        # An explicit partition count stops AQE from coalescing these small, CPU-heavy partitions.
        .repartition(
            get_shuffle_partitions(bucketed.sparkSession), "pool", "ones", "tile"
        )
        .join(tiles.hint("merge"), ["pool", "ones", "tile"])
        .select("visitors", "prints")
        .mapInArrow(partial(_compare_tile_pairs, radius), "source long, target long")
    )


def _compare_tile_pairs(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pending = [np.empty((2, 0), np.uint64)]
        num_pending = 0
        for pair in zip(batch["visitors"], batch["prints"]):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            for edges in _find_close_pairs(left, right, radius):
                pending.append(edges)
                num_pending += edges.shape[1]
                if num_pending > _MAX_PENDING_EDGES:
                    pending = [_spanning_forest(np.hstack(pending))]
                    num_pending = 0
        source, target = _spanning_forest(np.hstack(pending)).view(np.int64)
        yield pa.record_batch({"source": source, "target": target})


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    rows_per_strip = max(1, _CELLS_PER_STRIP // len(right))
    for start in range(0, len(left), rows_per_strip):
        strip = left[start : start + rows_per_strip]
        distances = np.bitwise_count(strip[:, None] ^ right)
        if distances.min() <= radius:
            strip_indices, right_indices = np.divmod(
                np.flatnonzero(distances <= radius), len(right)
            )
            yield np.stack([strip[strip_indices], right[right_indices]])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return np.stack([nodes[is_non_root], nodes[roots[is_non_root]]])
