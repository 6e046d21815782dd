"""Shuffle many small records by bucket in compressed blocks instead of one Spark row per record.

Each mapper writes one block per bucket. With more than ``MAX_FAN_OUT`` buckets the blocks would be
nearly empty, so records are first partitioned by bucket range and then repacked, at the cost of an
extra shuffle. Two shuffles are enough for 67 million buckets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil, log
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

SHUFFLE_BLOCK_SCHEMA = "address long, parcel binary"
MAX_FAN_OUT = 8192


@dataclass(frozen=True)
class RecordShuffler:
    """Shuffle records of NumPy dtype ``layout`` by ``bucket``, which must be below ``buckets``."""

    layout: np.dtype
    buckets: int
    fan_out: int = MAX_FAN_OUT

    def send(self, records: np.ndarray) -> pa.RecordBatch:
        """Serialize ``records`` into rows of ``SHUFFLE_BLOCK_SCHEMA``.

        Fields wider than their type in ``layout`` are truncated to their low-order bytes.
        """
        return self._pack(
            self._range_widths()[0], np.ascontiguousarray(records, self.layout)
        )

    def deliver(
        self,
        blocks: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle ``blocks`` and apply ``func`` to each bucket's records."""
        return self._per_address(self._routed(blocks), func, schema)

    def deliver_with(
        self,
        blocks: DataFrame,
        other: Self,
        other_blocks: DataFrame,
        func: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`deliver`, but cogroup by bucket with the records shuffled by ``other``."""

        def unpack_and_apply(records: np.ndarray, block_table: pa.Table) -> pa.Table:
            return pa.table(func(records, other._unpack(block_table)))

        return self.deliver_to(
            blocks, other._routed(other_blocks), unpack_and_apply, schema
        )

    def deliver_to(
        self,
        blocks: DataFrame,
        rows: DataFrame,
        func: Callable[[np.ndarray, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`deliver`, but cogroup with the ``rows`` whose ``address`` is the bucket."""

        def unpack_and_apply(block_table: pa.Table, row_table: pa.Table) -> pa.Table:
            return func(self._unpack(block_table), row_table)

        cogrouped = (
            self._routed(blocks).groupBy("address").cogroup(rows.groupBy("address"))
        )
        return cogrouped.applyInArrow(unpack_and_apply, schema)

    def _routed(self, blocks: DataFrame) -> DataFrame:
        for width in self._range_widths()[1:]:
            blocks = self._per_address(
                blocks, partial(self._pack, width), SHUFFLE_BLOCK_SCHEMA
            )
        return blocks

    def _range_widths(self) -> list[int]:
        num_shuffles = max(1, ceil(log(self.buckets, self.fan_out)))
        return [
            ceil(self.buckets ** (1 / num_shuffles)) ** n
            for n in reversed(range(num_shuffles))
        ]

    def _pack(self, width: int, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into one block per bucket range, byte-transposed for better compression."""
        # Each mapper salts its shuffle keys within each bucket range to spread the load evenly.
        salt = int(records["bucket"].sum()) % width
        shuffle_keys = records["bucket"].astype(np.int64) // width * width + salt
        order = np.argsort(
            shuffle_keys.astype(np.min_scalar_type(2 * self.buckets)), kind="stable"
        )
        starts = np.flatnonzero(np.diff(shuffle_keys[order], prepend=-1))
        rows = records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [compress(part.T.copy()) for part in np.split(rows, starts)[1:]]
        block_keys = shuffle_keys[order[starts]]
        return pa.record_batch(
            {"address": block_keys, "parcel": pa.array(blocks, pa.binary())}
        )

    def _unpack(self, block_table: pa.Table) -> np.ndarray:
        record_size = self.layout.itemsize
        parts = map(
            zstandard.ZstdDecompressor().decompress, block_table["parcel"].to_pylist()
        )
        rows = (
            np.frombuffer(part, np.uint8).reshape(record_size, -1).T.copy()
            for part in parts
        )
        return np.frombuffer(b"".join(rows), self.layout)

    def _per_address(
        self,
        blocks: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        def unpack_and_apply(block_table: pa.Table) -> pa.Table:
            return pa.table(func(self._unpack(block_table)))

        return blocks.groupBy("address").applyInArrow(unpack_and_apply, schema)
