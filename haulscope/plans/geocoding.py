"""Reverse geocoding using the gazetteer and the logged replies of a geocoding service."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import StructType

from haulscope.functions.clock import date_literal, utc_day, utc_week_start
from haulscope.functions.geo import is_valid_position
from haulscope.functions.labels import (
    NAME_LEVELS,
    city_label,
    preferred_level,
    preferred_name,
    display_name,
)
from haulscope.operators.nearest import PlaceIndex
from haulscope.operators.strict_json import with_json_object
from haulscope.plans.readings import load_gazetteer, load_history
from haulscope.session import cached, resolve_job_dir, materialize
from haulscope.sources.batches import BatchTable
from haulscope.sources.files import FileSystemClient
from haulscope.sources.snapshots import SnapshotTable
from haulscope.sources.tables import (
    collect_distinct_days,
    load,
    read_day_partitions,
    write_partitions,
)

POSITION_COLUMNS = ["latitude", "longitude"]

_HTTP_OK = 200

# Parse names as variants, since a string field would coerce a number or an array into a name.
_ADDRESS_SCHEMA = (
    f"address struct<{', '.join(f'{level} variant' for level in NAME_LEVELS)}>"
)


def label_replies(replies: DataFrame) -> DataFrame:
    """Add ``city``, ``name_level`` and ``answered`` to each logged request, keeping duplicates.

    A request is answered if its position is valid and it returned HTTP 200 with a single JSON object.
    """
    parsed_df = with_json_object(replies, "reply_body", ["error"], "reply").withColumn(
        "address", from_json("reply_body", _ADDRESS_SCHEMA)["address"]
    )

    def extract_name(level: str) -> Column:
        value = col("address")[level]
        return when(schema_of_variant(value) == "STRING", value.cast("string"))

    has_valid_reply = (col("http_status") == _HTTP_OK) & col("reply").isNotNull()
    is_answered = (has_valid_reply & is_valid_position()).eqNullSafe(True)
    is_found = col("reply.error").isNull()
    return parsed_df.withColumn("name", preferred_name(extract_name)).select(
        *replies.columns,
        is_answered.alias("answered"),
        city_label(is_answered, is_found, display_name(col("name"))).alias("city"),
        when(is_answered & is_found, preferred_level(extract_name)).alias("name_level"),
    )


def replies_to_cache_entries(replies: DataFrame) -> DataFrame:
    """Return one cache entry per answered request."""
    return (
        label_replies(replies)
        .filter("answered")
        .select(*POSITION_COLUMNS, "city", "request_id", "requested_at")
        .distinct()
        .withColumn("answers", lit(1).cast("bigint"))
    )


def merge_cache_entries(entries: DataFrame) -> DataFrame:
    """Merge cache entries by position, keeping the latest label and summing ``answers``."""
    return (
        entries.groupBy(POSITION_COLUMNS)
        .agg(
            F.max(struct("requested_at", "request_id", "city")).alias("newest"),
            F.sum("answers").alias("answers"),
        )
        .select(
            *POSITION_COLUMNS,
            "newest.city",
            "newest.request_id",
            "newest.requested_at",
            "answers",
        )
    )


class GeocodeCache:
    """Persistent cache of the latest label per position. Loads may overlap and arrive out of order.

    The cost of a load scales with its size. It reads merged request ids from its own day partitions
    only, and writes its entries as a separate batch. Batches are compacted into the main table once
    those written since the last compaction hold at least as many entries as that table.
    """

    _ENTRIES = (
        "latitude double, longitude double, city string, "
        "request_id bigint, requested_at timestamp, answers bigint"
    )
    _REQUESTS = "request_id bigint, day date, attempt bigint"

    def __init__(self, spark: SparkSession, cache_dir: str):
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._folded = SnapshotTable(spark, f"{cache_dir}/entries", self._ENTRIES)
        self._loads = BatchTable(spark, f"{cache_dir}/loads", self._ENTRIES)
        self._requests = f"{cache_dir}/merged_requests"
        self._markers = f"{cache_dir}/finished_loads"

    def merge(self, entries: DataFrame) -> None:
        """Upsert rows from :func:`replies_to_cache_entries`, skipping requests already merged."""
        dated_df = entries.withColumn("day", utc_day("requested_at"))
        schema = StructType.fromDDL(self._REQUESTS)
        merged_requests = read_day_partitions(
            self._spark, self._requests, collect_distinct_days(dated_df), schema
        )
        # Ignore partial writes from failed loads, and never reuse their batch ids.
        started_ids = self._loads.batch_ids()
        committed_ids = self._finished()
        merged_requests = merged_requests.filter(
            ~col("attempt").isin(*started_ids - committed_ids)
        )
        batch_id = max(started_ids, default=0) + 1

        with cached(
            dated_df.join(merged_requests.select("request_id"), "request_id", "anti")
        ) as new_entries:
            self._loads.write(merge_cache_entries(new_entries), batch_id)
            requests = new_entries.select(
                "request_id", "day", lit(batch_id).alias("attempt")
            )
            write_partitions(requests, self._requests, "day", "attempt")
        self._files.write_text(f"{self._markers}/{batch_id}", "")
        if self._unfolded().count() >= self._folded.read().count():
            self._folded.write(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Return one row per cached position."""
        return merge_cache_entries(self._folded.read().union(self._unfolded()))

    def _finished(self) -> set[int]:
        return {
            int(name) for name in self._files.names_in(self._markers) if name.isdigit()
        }

    def _unfolded(self) -> DataFrame:
        last_compacted_id = self._folded.version() or 0
        return self._loads.read_only(
            batch_id for batch_id in self._finished() if batch_id > last_compacted_id
        )


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every reading with the name of its nearest place within 25 km."""
    positions = load_history(spark, data_dir).select("reading_id", *POSITION_COLUMNS)
    return load_gazetteer(spark, data_dir).label(positions).drop(*POSITION_COLUMNS)


def approx_nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest place for every distinct position, with no distance limit."""
    valid_df = load_history(spark, data_dir).filter(is_valid_position())
    index = PlaceIndex(load(spark, data_dir, "places"), radius_km=None)
    return index.nearest(
        valid_df.groupBy(POSITION_COLUMNS).agg(count("*").alias("readings"))
    )


def geocoder_reply_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw geocoder replies into one city label per request."""
    labelled_df = label_replies(load(spark, data_dir, "geocoder_replies"))
    return labelled_df.select("request_id", "city", "name_level").distinct()


def geocode_cache_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the reply log in weekly batches into a cache of the latest label per position."""
    entries = materialize(
        replies_to_cache_entries(load(spark, data_dir, "geocoder_replies"))
    )
    cache = GeocodeCache(spark, f"{resolve_job_dir(spark, out_dir)}/geocode_cache")
    week = utc_week_start("requested_at")
    for (week_start,) in entries.select(week).distinct().collect():
        cache.merge(entries.filter(week == date_literal(week_start)))
    return cache.read()
