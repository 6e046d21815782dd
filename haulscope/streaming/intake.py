"""Topic ingestion: decoding, dead letters, deduplication, feed health and archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    make_dt_interval,
    sequence,
    session_window,
    struct,
    unix_seconds,
    when,
    window,
    xxhash64,
)
from pyspark.sql.types import StructType

from haulscope.functions.clock import seconds_between, utc_day
from haulscope.operators.skew import Lookup
from haulscope.operators.wait_windows import WINDOW_SECONDS
from haulscope.plans.history import DEDUP_KEY
from haulscope.plans.readings import filter_by_time_ranges, load_history
from haulscope.schemas import MESSAGE_SCHEMA, READING_COLUMNS, READING_SCHEMA
from haulscope.session import cached, run_concurrently
from haulscope.sources.files import FileSystemClient
from haulscope.sources.tables import (
    create_empty_df,
    read_day_partitions,
    write_partitions,
)
from haulscope.sources.topic import dead_letters, decode_messages
from haulscope.streaming.job import CATCH_UP_FEED, Feed, StreamJob
from haulscope.streaming.windows import (
    timing_fault,
    with_arrival_watermark,
    with_session_watermark,
)

RESEND_GAP = "10 minutes"

DEDUPLICATED_SCHEMA = f"{MESSAGE_SCHEMA}, asset_id string, resends bigint"
HEALTH_SCHEMA = (
    "window_end timestamp, messages bigint, rejected bigint, untimed bigint, late bigint, "
    "early bigint, max_lag_seconds double"
)
_FAULT_COLUMNS = ("rejected", "untimed", "late", "early")


def sessionize_resends(messages: DataFrame) -> DataFrame:
    """Group identical payloads into session windows with a ten-minute gap."""
    # Payloads share a common prefix, so sorting is much faster with their hash as the leading key.
    payload_hash = xxhash64("payload").alias("fingerprint")
    return (
        with_session_watermark(
            decode_messages(messages, "asset_id").filter("asset_id IS NOT NULL")
        )
        .groupBy(
            payload_hash,
            "payload",
            "asset_id",
            session_window("arrived_at", RESEND_GAP),
        )
        .agg(
            F.min(struct("arrived_at", "msg_offset")).alias("original"),
            count("*").alias("copies"),
        )
    )


def compute_feed_health(messages: DataFrame) -> DataFrame:
    """Compute the message count, fault counts and maximum lag per five-minute arrival window."""
    fault = when(col("asset_id").isNull(), "rejected").otherwise(timing_fault())
    lag = when(col("asset_id").isNotNull(), seconds_between("event_time", "arrived_at"))
    return (
        with_arrival_watermark(decode_messages(messages, "event_time"))
        .groupBy(window("arrived_at", f"{WINDOW_SECONDS} seconds"))
        .agg(
            count("*").alias("messages"),
            *(count_if(fault == name).alias(name) for name in _FAULT_COLUMNS),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def fill_empty_windows(windows: DataFrame, last_published: DataFrame) -> DataFrame:
    """Zero-fill windows with no messages, starting from the last published ``window_end``."""
    window_ends = windows.select("window_end").union(last_published)
    step = make_dt_interval(secs=lit(WINDOW_SECONDS))
    all_ends = window_ends.agg(
        sequence(F.min("window_end"), F.max("window_end"), step).alias("ends")
    )
    empty_windows = all_ends.select(explode("ends").alias("window_end")).subtract(
        window_ends
    )
    all_windows = windows.unionByName(empty_windows, allowMissingColumns=True)
    return all_windows.fillna(0, ["messages", *_FAULT_COLUMNS])


class ReadingArchive:
    """Stores live readings missing from the history, partitioned by day and micro-batch."""

    _SCHEMA = f"msg_offset bigint, day date, {READING_SCHEMA}, batch bigint"

    def __init__(self, history: DataFrame, path: str):
        self._spark = history.sparkSession
        self._history = history
        self._path = path
        self._schema = StructType.fromDDL(self._SCHEMA)

    def add(self, timestamped_records: DataFrame, batch_id: int) -> None:
        """Append the first record of each reading that is not yet in the history or the archive.

        Deduplication runs against the stored tables, so it has no time limit. Only the time range
        that the batch covers in each day is read, and those rows are semi-joined with the batch's
        keys before they are shuffled.
        """
        records = timestamped_records.withColumn("day", utc_day("event_time"))
        epoch_seconds = unix_seconds("event_time")
        day_bounds = (
            records.groupBy("day")
            .agg(F.min(epoch_seconds), F.max(epoch_seconds) + 1)
            .collect()
        )
        ranges_by_day = {day: (start, end) for day, start, end in day_bounds}
        archived = read_day_partitions(
            self._spark, self._path, ranges_by_day, self._schema
        )
        stored_keys = self._history.select(DEDUP_KEY).union(
            archived.filter(col("batch") < batch_id).select(DEDUP_KEY)
        )
        batch_keys = Lookup(records.select(DEDUP_KEY).distinct(), DEDUP_KEY)
        existing_keys = batch_keys.attach(
            filter_by_time_ranges(stored_keys, ranges_by_day.values()), "semi"
        ).distinct()
        value_columns = [
            column for column in READING_COLUMNS if column not in DEDUP_KEY
        ]
        new_readings = (
            records.groupBy(DEDUP_KEY)
            .agg(
                F.min(struct("arrived_at", "msg_offset", "day", *value_columns)).alias(
                    "first"
                )
            )
            .join(existing_keys, DEDUP_KEY, "anti")
            .select(*DEDUP_KEY, "first.*", lit(batch_id).alias("batch"))
        )
        write_partitions(
            new_readings.select(self._schema.names), self._path, "day", "batch"
        )

    def read(self) -> DataFrame:
        """Return all archived readings."""
        if not FileSystemClient(self._spark).exists(self._path):
            return create_empty_df(self._spark, self._schema).drop("batch")
        archived = self._spark.read.schema(self._schema).parquet(self._path)
        return archived.select(self._schema.names).drop("batch")


def topic_decode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Decode the topic's JSON messages into a table of typed records."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        read_records = job.append(job.records(), "records")
    return read_records()


def topic_dead_letters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Write unusable messages to a dead-letter table, with the rejection reason."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        read_rejected = job.append(dead_letters(job.messages()), "dead_letters")
    return read_rejected()


def topic_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Deduplicate and count producer resends. A payload's state expires after a ten-minute gap."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        deduplicated = job.table("kept_messages", DEDUPLICATED_SCHEMA)

        def write_batch(sessions: DataFrame, batch_id: int) -> None:
            deduplicated.write(
                sessions.selectExpr("*", "original.*", "copies - 1 AS resends"),
                batch_id,
            )

        job.publish_windows(
            sessionize_resends(job.messages()), "kept_messages", write_batch
        )
    return deduplicated.read().drop("payload")


def topic_health_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Monitor feed health by counting rejected, untimed, late and early messages per five minutes."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        health = job.table("feed_health", HEALTH_SCHEMA)
        window_state = job.table("state/last_window", "window_end timestamp")

        def write_batch(totals: DataFrame, batch_id: int) -> None:
            windows = totals.withColumn("window_end", col("window.end"))
            last_published = window_state.read_only([batch_id - 1] if batch_id else [])
            health.write(fill_empty_windows(windows, last_published), batch_id)
            window_ends = windows.select("window_end").union(last_published)
            window_state.write(
                window_ends.agg(F.max("window_end").alias("window_end")), batch_id
            )

        job.publish_windows(
            compute_feed_health(job.messages()), "feed_health", write_batch
        )
    return health.read()


def topic_archive_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed = CATCH_UP_FEED,
) -> DataFrame:
    """Archive each live reading exactly once, skipping those already in the history."""
    with StreamJob(spark, data_dir, out_dir, feed) as job:
        archive = ReadingArchive(load_history(spark, data_dir), job.path("archive"))
        untimed = job.table(
            "untimed", f"msg_offset bigint, arrived_at timestamp, {READING_SCHEMA}"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                run_concurrently(
                    spark,
                    lambda: archive.add(
                        batch_df.filter("event_time IS NOT NULL"), batch_id
                    ),
                    lambda: untimed.write(
                        batch_df.filter("event_time IS NULL"), batch_id
                    ),
                )

        job.each_batch(job.records(), "archive", process_batch)
    return archive.read()
