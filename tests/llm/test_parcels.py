"""Test that records reach their bucket intact, directly or via intermediate range shuffles."""

import numpy as np
import pyarrow as pa
import pytest

from haulscope.llm.parcels import SHUFFLE_BLOCK_SCHEMA, RecordShuffler
from tests.comparison import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize(("fan_out", "shuffles"), [(100, 1), (8, 2), (4, 3)])
def test_each_bucket_receives_all_its_records_in_one_batch(spark, fan_out, shuffles):
    shuffler = RecordShuffler(
        np.dtype([("bucket", "<u4"), ("value", "<i8")]), buckets=50, fan_out=fan_out
    )

    def to_shuffle_blocks(batches):
        for batch in batches:
            yield shuffler.send(
                np.array(
                    [(n % 50, n) for n in batch["id"].to_pylist()], shuffler.layout
                )
            )

    def reduce_bucket(records):
        return pa.record_batch({"values": [np.sort(records["value"])]})

    blocks_df = spark.range(1000, numPartitions=7).mapInArrow(
        to_shuffle_blocks, SHUFFLE_BLOCK_SCHEMA
    )
    result_df = shuffler.deliver(blocks_df, reduce_bucket, "values array<long>")
    assert get_physical_plan(result_df).count(") Exchange") == shuffles
    assert_rows_equal(
        result_df, [(list(range(bucket, 1000, 50)),) for bucket in range(50)]
    )
