"""Vectorized grouping and lookup of 64-bit hashes within a task."""

import numpy as np


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of unsigned ``keys`` and the offsets of its equal-key groups."""
    # Sorting values is several times faster than argsort, so pack each index into the low bits.
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys & ~index_mask
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        low_bits_order = np.argsort(keys, kind="stable")
        order = order[low_bits_order]
        keys = keys[low_bits_order]
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return order, np.flatnonzero(is_boundary)


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each hash to an equal-width range bucket. Sorted keys yield sorted bucket ids."""
    bucket_ids = keys.view(np.uint64) >> 32
    bucket_ids *= np.uint64(num_buckets)
    bucket_ids >>= 32
    return bucket_ids.view(np.int64)
