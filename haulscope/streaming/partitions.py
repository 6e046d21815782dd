"""Traffic alerts for a topic that spreads each asset's messages over unevenly consumed partitions.

Each partition is ordered by time, so no new record can precede the *watermark*: the minimum of the
latest timestamps read from each partition. Records before it are final. The rest are buffered, and
their alerts are published provisionally until every partition has advanced past them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftleft, shiftright, unix_micros

from haulscope.functions.rules import STATUS_COLUMNS, alert_columns, is_critical
from haulscope.operators.alerts import detect_state_changes, update_critical_assets
from haulscope.operators.timeline import ASSET_ARRIVALS
from haulscope.session import cached, run_concurrently
from haulscope.sources.batches import BatchTable
from haulscope.sources.topic import decode_messages
from haulscope.streaming.job import StreamJob

PARTITIONED_SCHEMA = "topic_partition int, partition_offset bigint, payload string, record_time timestamp"
_ALERT_SCHEMA = (
    "topic_partition int, partition_offset bigint, record_time timestamp, asset_id string, "
    "alert_type string, message string"
)
_BUFFER_SCHEMA = (
    "msg_offset bigint, arrived_at timestamp, asset_id string, critical boolean"
)

# Partition and offset are packed into one sort key that breaks ties between equal timestamps.
_OFFSET_BITS = 47


def start_merged_alerts(
    job: StreamJob, messages: DataFrame, num_partitions: int
) -> BatchTable:
    """Start a query that appends to the ``alerts`` table from a ``PARTITIONED_SCHEMA`` stream.

    Each asset's records are ordered by time, partition and offset. No record is dropped as late, so
    while any topic partition is idle, all newer records from the others are buffered.
    """
    alerts = job.table("alerts", _ALERT_SCHEMA)
    buffer = job.snapshot("state/held_records", _BUFFER_SCHEMA)
    critical_assets = job.snapshot("state/stuck_assets", "asset_id string")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_critical = critical_assets.read(before=batch_id)
        records = buffer.read(before=batch_id).unionByName(batch_df)
        changes = detect_state_changes(
            records.filter("asset_id IS NOT NULL"), ASSET_ARRIVALS, prev_critical
        )
        with cached(records), cached(changes):
            is_final = _is_before_watermark(records, num_partitions)
            run_concurrently(
                job.spark,
                lambda: alerts.write(
                    _to_partitioned_alerts(changes.filter(is_final)), batch_id
                ),
                lambda: alerts.write(
                    _to_partitioned_alerts(changes.filter(~is_final)), batch_id + 1
                ),
                lambda: critical_assets.write(
                    update_critical_assets(prev_critical, changes.filter(is_final)),
                    batch_id,
                ),
                lambda: buffer.write(records.filter(~is_final), batch_id),
            )

    partition_prefix = shiftleft(col("topic_partition").cast("long"), _OFFSET_BITS)
    normalized_messages = messages.select(
        (partition_prefix + col("partition_offset")).alias("msg_offset"),
        col("record_time").alias("arrived_at"),
        "payload",
    )
    states = decode_messages(normalized_messages, *STATUS_COLUMNS).select(
        "msg_offset", "arrived_at", "asset_id", is_critical().alias("critical")
    )
    job.each_batch(states, "alerts", process_batch)
    return alerts


def _topic_partition() -> Column:
    return shiftright("msg_offset", _OFFSET_BITS).cast("int").alias("topic_partition")


def _is_before_watermark(records: DataFrame, num_partitions: int) -> Column:
    """Return a predicate for records before the watermark, or false until all partitions have data.

    Each partition's latest message is always buffered, so ``records`` determines the watermark.
    """
    arrival_micros = unix_micros("arrived_at")
    latest_by_partition = records.groupBy(_topic_partition()).agg(
        F.max(arrival_micros).alias("latest")
    )
    partitions_seen, watermark = latest_by_partition.agg(
        count("*"), F.min("latest")
    ).first()
    return (
        arrival_micros < watermark if partitions_seen >= num_partitions else lit(False)
    )


def _to_partitioned_alerts(changes: DataFrame) -> DataFrame:
    return changes.select(
        _topic_partition(),
        col("msg_offset").bitwiseAND(2**_OFFSET_BITS - 1).alias("partition_offset"),
        col("arrived_at").alias("record_time"),
        "asset_id",
        *alert_columns(col("critical")),
    )
