"""Remove passages that also occur in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences give every residue
(Burkhardt and Kärkkäinen, 2003). Wherever two copies of a passage begin, both reach a cover
position after the same number of words, fewer than the period. So it is enough to compare short
n-grams (*anchors*) at cover positions only: three positions in seven for windows of 13 words.

1. Shuffle the anchors of all documents by hash and keep those that occur in multiple documents.
2. Extend each shared anchor left and right to the full windows that contain it. Shuffle these by
   hash as well; a window is a duplicate if it also occurs under a smaller ``doc_id``.
3. Remove the words covered by duplicate windows.

Occurrences are never joined pairwise. Duplicates within a batch are resolved map-side and only the
earliest is shuffled by hash, so even a passage in a third of all documents does not cause skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, struct, when

from haulscope.llm.columns import SPANS_SCHEMA, unpack_row, pack_row, remove_spans
from haulscope.llm.parcels import SHUFFLE_BLOCK_SCHEMA, RecordShuffler
from haulscope.llm.tasks import split_batches
from haulscope.llm.words import (
    TokenizedTexts,
    hash_strings_128,
    lengths_to_offsets,
    mix_bits,
)
from haulscope.session import get_shuffle_partitions

# Bounds on input text per hash bucket. Larger buckets would overload a task, and smaller ones would
# create too many shuffle blocks. Within the bounds, use enough buckets to keep all partitions busy.
_MAX_BYTES_PER_BUCKET = 8 * 1024 * 1024
_MIN_BYTES_PER_BUCKET = 512 * 1024

# Record layouts for shuffled occurrences. ``bucket`` comes from one half of a 128-bit hash and
# ``key`` from the other. ``place`` holds the word position in its low 32 bits and, in its high
# bits, a hash that distinguishes rows with the same id. Anchors only generate candidates, so the
# low 32 bits of ``key`` and ``place`` are enough for them.
_COMMON_FIELDS = [("bucket", "<u4"), ("settled", "?"), ("doc_id", "<i8")]
_WINDOW_DTYPE = np.dtype([*_COMMON_FIELDS, ("key", "<u8"), ("place", "<i8")])
_ANCHOR_DTYPE = np.dtype([*_COMMON_FIELDS, ("key", "<u4"), ("place", "<u4")])

_MatchPredicate = Callable[[np.ndarray], np.ndarray]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    period: int | None = None,
    spans_column: str = "removed",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the
    original input, so the earliest document keeps a passage, and repeats within one document are
    kept. ``spans_column`` lists the removed word ranges and replaces any column of that name. Other
    columns pass through, and a text with no removals stays byte-identical.

    A longer ``period`` means fewer but shorter anchors; it does not change the result.

    Each input row produces one output row. Null and short texts have no windows. Rows with a null
    id are excluded from matching. Rows that share an id are processed independently and never
    count as duplicates of each other.
    """
    cover = _DifferenceCover(window, period or (window + 1) // 2)
    packed_docs = docs.select(col("doc_id").cast("long"), pack_row())
    text = col("row.text")
    # This makes both joins below need the same columns, so Spark shuffles the documents only once.
    row_hash = F.hash(col("row").cast("string")).alias("variant")
    text_if_matched = when(col("places").isNotNull(), text).alias("text")

    text_bytes = packed_docs.agg(F.sum(octet_length(text))).first()[0] or 0
    target_buckets = min(
        2 * get_shuffle_partitions(docs.sparkSession),
        text_bytes // _MIN_BYTES_PER_BUCKET,
    )
    num_buckets = max(1, target_buckets, text_bytes // _MAX_BYTES_PER_BUCKET)
    anchor_shuffler = RecordShuffler(_ANCHOR_DTYPE, num_buckets)
    window_shuffler = RecordShuffler(_WINDOW_DTYPE, num_buckets)

    anchors = (
        packed_docs.where(col("doc_id").isNotNull())
        .select("doc_id", F.hash(text).alias("variant"), text)
        .mapInArrow(
            partial(_send_anchors, cover, anchor_shuffler), SHUFFLE_BLOCK_SCHEMA
        )
    )
    windows = (
        packed_docs.join(
            _find_matching_positions(anchors, anchor_shuffler, _is_shared),
            "doc_id",
            "left",
        )
        .select("doc_id", row_hash, text_if_matched, "places")
        .mapInArrow(
            partial(_send_extensions, cover, window_shuffler), SHUFFLE_BLOCK_SCHEMA
        )
    )

    @arrow_udf(SPANS_SCHEMA)
    def compute_spans(matches: pa.Array) -> pa.Array:
        batches = split_batches([pa.RecordBatch.from_struct_array(matches)])
        return pa.concat_arrays([_windows_to_spans(batch, window) for batch in batches])

    duplicate_positions = _find_matching_positions(
        windows, window_shuffler, _is_later_duplicate
    )
    # Otherwise a downstream filter would evaluate the UDF again, in a second Python worker.
    spans_udf = compute_spans.asNondeterministic()
    with_spans = packed_docs.join(duplicate_positions, "doc_id", "left").select(
        "row", spans_udf(struct(row_hash, text_if_matched, "places")).alias("spans")
    )
    spans = col("spans")
    return unpack_row(
        with_spans, text=remove_spans(text, spans), **{spans_column: spans}
    )


def difference_cover(period: int) -> list[int]:
    """Return about ``sqrt(2 * period)`` residues whose differences give every residue."""
    step = ceil(sqrt(period / 2))
    offsets = [*range(step), *range(2 * step - 1, period // 2 + step, step)]
    return sorted({offset % period for offset in offsets})


@dataclass(frozen=True)
class _Runs:
    """Fixed-length word n-grams, each stored as a start index and two hashes."""

    words: TokenizedTexts
    starts: np.ndarray
    bucket_hashes: np.ndarray
    keys: np.ndarray

    @classmethod
    def at(
        cls, words: TokenizedTexts, start_mask: np.ndarray | bool, length: int
    ) -> "_Runs":
        starts = np.flatnonzero(start_mask & (words.remaining >= length))
        word_hashes = hash_strings_128(words.vocabulary).take(words.codes, axis=1)
        hashes = np.zeros((2, len(starts)), np.uint64)
        for offset in range(length):
            hashes = mix_bits(hashes) + word_hashes.take(starts + offset, axis=1)
        return cls(words, starts, *hashes)

    def equal_to_any(self, match_mask: np.ndarray) -> np.ndarray:
        """Return the start indices of n-grams that equal a flagged n-gram in the same text."""
        group_ids, _ = pd.factorize(
            mix_bits(self.keys) + self.words.owners[self.starts].astype("u8")
        )
        return self.starts[
            np.bincount(group_ids, match_mask[self.starts])[group_ids] > 0
        ]


@dataclass(frozen=True)
class _DifferenceCover:
    window: int
    period: int

    def __post_init__(self) -> None:
        if not 1 <= self.period <= self.window:
            raise ValueError(
                "The period must lie between 1 and the length of the window."
            )

    def anchors(self, words: TokenizedTexts) -> _Runs:
        in_cover = np.isin(np.arange(self.period), difference_cover(self.period))
        length = self.window - self.period + 1
        return _Runs.at(words, in_cover[words.positions % self.period], length)

    def extensions(self, words: TokenizedTexts, anchor_starts: np.ndarray) -> _Runs:
        lookback = np.minimum(self.period - 1, words.positions[anchor_starts])
        contains_anchor = _coverage_mask(
            len(words.codes), anchor_starts - lookback, anchor_starts + 1
        )
        return _Runs.at(words, contains_anchor, self.window)


def _send_anchors(
    cover: _DifferenceCover, post: RecordShuffler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield _send_runs(
            post, batch, cover.anchors(TokenizedTexts.of(batch["text"])), _is_shared
        )


def _send_extensions(
    cover: _DifferenceCover, post: RecordShuffler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batch.drop_null() for batch in batches):
        words = TokenizedTexts.of(batch["text"])
        shared_starts = cover.anchors(words).equal_to_any(
            _position_mask(words, *_flatten_positions(batch))
        )
        yield _send_runs(
            post, batch, cover.extensions(words, shared_starts), _is_later_duplicate
        )


def _windows_to_spans(batch: pa.RecordBatch, window: int) -> pa.Array:
    words = TokenizedTexts.of(batch["text"])
    text_indices, packed_positions = _flatten_positions(batch)
    is_same_variant = (
        packed_positions >> 32 == batch["variant"].to_numpy()[text_indices]
    )
    match_mask = _position_mask(
        words,
        text_indices[is_same_variant],
        packed_positions[is_same_variant] & 0xFFFFFFFF,
    )
    duplicate_starts = _Runs.at(words, True, window).equal_to_any(match_mask)

    is_removed = _coverage_mask(
        len(words.codes), duplicate_starts, duplicate_starts + window
    )
    is_span_start = is_removed & ((words.positions == 0) | ~np.roll(is_removed, 1))
    is_span_end = is_removed & ((words.remaining == 1) | ~np.roll(is_removed, -1))
    bounds = np.array(
        [words.positions[is_span_start], words.positions[is_span_end] + 1], np.int32
    )
    spans = pa.StructArray.from_arrays(list(bounds), ["start", "stop"])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_span_start)[words.offsets], spans
    )


def _send_runs(
    post: RecordShuffler,
    batch: pa.RecordBatch,
    ngrams: _Runs,
    predicate: _MatchPredicate,
) -> pa.RecordBatch:
    """Emit n-grams that need a global comparison, plus local matches, deduplicated per text."""
    text_indices = ngrams.words.owners[ngrams.starts]
    variants = batch["variant"].to_numpy().astype(np.int64)[text_indices]
    records = np.zeros(len(text_indices), _WINDOW_DTYPE)
    records["bucket"] = ngrams.bucket_hashes % np.uint64(post.buckets)
    records["key"] = ngrams.keys
    records["doc_id"] = batch["doc_id"].to_numpy()[text_indices]
    records["place"] = variants << 32 | ngrams.words.positions[ngrams.starts]
    text_hashes = mix_bits(records["doc_id"].astype("u8")) + variants.astype("u8")
    records = records[~pd.Index(mix_bits(text_hashes) + ngrams.keys).duplicated()]
    return post.send(
        np.append(
            records[~_is_later_duplicate(records)],
            _mark_settled(records[predicate(records)], post),
        )
    )


def _mark_settled(matches: np.ndarray, post: RecordShuffler) -> np.ndarray:
    """Mark matches as needing no further comparison, clear their key and rebucket by ``doc_id``."""
    matches = _sort_by_document(matches)
    matches["settled"], matches["key"] = True, 0
    matches["bucket"] = (mix_bits(matches["doc_id"].astype("u8")) >> 32) % np.uint64(
        post.buckets
    )
    return matches


def _sort_by_document(matches: np.ndarray) -> np.ndarray:
    return matches[np.argsort(matches["doc_id"], kind="stable")]


def _find_matching_positions(
    blocks: DataFrame, post: RecordShuffler, predicate: _MatchPredicate
) -> DataFrame:
    """Return ``doc_id`` and the ``places`` of its n-grams that satisfy ``predicate`` corpus-wide."""

    def find_matches(found: np.ndarray) -> pa.RecordBatch:
        unresolved = found[~found["settled"]]
        matches = np.append(found[found["settled"]], unresolved[predicate(unresolved)])
        return post.send(_mark_settled(matches, post))

    def group_by_document(matches: np.ndarray) -> pa.RecordBatch:
        matches = _sort_by_document(matches)
        doc_ids, counts = np.unique(matches["doc_id"], return_counts=True)
        positions = pa.ListArray.from_arrays(
            lengths_to_offsets(counts), matches["place"].astype(np.int64)
        )
        return pa.record_batch({"doc_id": doc_ids, "places": positions})

    matches = post.deliver(blocks, find_matches, SHUFFLE_BLOCK_SCHEMA)
    return post.deliver(matches, group_by_document, "doc_id long, places array<long>")


def _is_later_duplicate(found: np.ndarray) -> np.ndarray:
    return found["doc_id"] > _reduce_doc_ids_by_key(found, np.minimum)


def _is_shared(found: np.ndarray) -> np.ndarray:
    return _reduce_doc_ids_by_key(found, np.minimum) < _reduce_doc_ids_by_key(
        found, np.maximum
    )


def _reduce_doc_ids_by_key(found: np.ndarray, reducer: np.ufunc) -> np.ndarray:
    group_ids, keys = pd.factorize(found["key"])
    reduced = np.empty(len(keys), np.int64)
    reduced[group_ids] = found["doc_id"]
    reducer.at(reduced, group_ids, np.ascontiguousarray(found["doc_id"]))
    return reduced[group_ids]


def _flatten_positions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    counts = pc.list_value_length(batch["places"]).fill_null(0).to_numpy()
    return (
        np.repeat(np.arange(len(counts)), counts),
        batch["places"].flatten().to_numpy(),
    )


def _position_mask(
    words: TokenizedTexts, text_indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    mask = np.zeros(len(words.codes), bool)
    mask[
        (words.offsets[text_indices] + positions)[
            positions < words.lengths[text_indices]
        ]
    ] = True
    return mask


def _coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
