"""History table maintenance: deduplication and upserts of corrected uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from haulscope.functions.clock import utc_day
from haulscope.operators.skew import salted_join
from haulscope.plans.readings import load_history
from haulscope.schemas import READING_COLUMNS, READING_SCHEMA
from haulscope.session import (
    resolve_job_dir,
    materialize,
    materialize_with_metric,
    run_concurrently,
)
from haulscope.sources.csv_export import parse_typed_rows
from haulscope.sources.files import FileSystemClient
from haulscope.sources.tables import (
    collect_distinct_days,
    load,
    read_day_partitions,
    replace_table,
    write_partitions,
)

# Key and value columns of a reading. The timestamp comes first so sorts rarely compare strings.
DEDUP_KEY = ["event_time", "asset_id"]
_VALUE_COLUMNS = [column for column in READING_COLUMNS if column not in DEDUP_KEY]


def deduplicate(readings: DataFrame) -> DataFrame:
    """Return the last loaded row per key, with a ``copies`` count and a ``conflicting`` flag.

    Uses only simple aggregates, so even heavily duplicated keys are reduced before the shuffle.
    Duplicates conflict if and only if the min and max of their value structs differ.
    """
    has_null_key = col("asset_id").isNull() | col("event_time").isNull()
    payload = struct(*_VALUE_COLUMNS)
    return (
        readings.groupBy(*DEDUP_KEY, when(has_null_key, col("reading_id")))
        .agg(
            F.max("reading_id").alias("reading_id"),
            max_by(payload, "reading_id").alias("content"),
            count("*").alias("copies"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
        )
        .select("reading_id", *DEDUP_KEY, "content.*", "copies", "conflicting")
    )


class HistoryTable:
    """Parquet history table, partitioned by UTC day, that supports upserts from uploads.

    ``action`` records each row's lineage: kept from the initial load, or inserted or
    updated by an upload. ``source_id`` is its reading_id or its line_id in that upload.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._folder = folder
        self._path = f"{folder}/history"
        self._schema = StructType.fromDDL(
            f"action string, source_id bigint, {READING_SCHEMA}, day date"
        )

    def create_if_absent(self, readings: DataFrame) -> None:
        """Initialize the table from ``readings`` if it has not been created yet."""
        marker_path = f"{self._folder}/_CREATED"
        if not self._files.exists(marker_path):
            rows = readings.withColumns(
                {"action": lit("kept"), "source_id": col("reading_id")}
            )
            write_partitions(self._conform(rows), self._path, "day")
            self._files.write_text(marker_path, "")

    def merge(self, csv_lines: DataFrame) -> None:
        """Upsert an upload by asset and event time, rewriting only the affected day partitions.

        New partitions are staged next to the table before any existing one is overwritten, so an
        interrupted merge is safe to retry. Uploads that have already been merged are skipped.
        Rows with a null key go to ``uploads/<fingerprint>/quarantine``.
        """
        parsed = parse_typed_rows(csv_lines).drop("fields")
        upload, checksum = materialize_with_metric(
            parsed, bit_xor(xxhash64(*csv_lines.columns))
        )
        upload_dir = f"{self._folder}/uploads/{(checksum or 0) % 2**64:016x}"
        if self._files.exists(f"{upload_dir}/_MERGED"):
            return

        if not self._files.exists(f"{upload_dir}/_PREPARED"):
            has_key = col("asset_id").isNotNull() & col("event_time").isNotNull()
            null_key_rows = upload.filter(~has_key).select(csv_lines.columns)
            run_concurrently(
                self._spark,
                lambda: replace_table(null_key_rows, f"{upload_dir}/quarantine"),
                lambda: replace_table(
                    self._merged_days(upload.filter(has_key)), f"{upload_dir}/days"
                ),
            )
            self._files.write_text(f"{upload_dir}/_PREPARED", "")

        staged = self._spark.read.schema(self._schema).parquet(f"{upload_dir}/days")
        write_partitions(staged, self._path, "day")
        self._files.write_text(f"{upload_dir}/_MERGED", "")

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        return self._spark.read.schema(self._schema).parquet(self._path).drop("day")

    def _merged_days(self, upload: DataFrame) -> DataFrame:
        latest = materialize(
            upload.groupBy(DEDUP_KEY)
            .agg(
                F.max(struct(col("line_id").alias("source_id"), *_VALUE_COLUMNS)).alias(
                    "last"
                )
            )
            .select(*DEDUP_KEY, "last.*", utc_day("event_time").alias("day"))
        )
        existing = read_day_partitions(
            self._spark, self._path, collect_distinct_days(latest), self._schema
        )
        unchanged = salted_join(
            existing, latest.select(DEDUP_KEY), DEDUP_KEY, "anti", ["source_id"]
        )
        existing_keys = existing.select(
            *DEDUP_KEY, lit("updated").alias("action")
        ).distinct()
        upserted = latest.join(existing_keys, DEDUP_KEY, "left").fillna(
            {"action": "inserted"}
        )
        return self._conform(unchanged.unionByName(upserted))

    def _conform(self, df: DataFrame) -> DataFrame:
        with_day = df.withColumn("day", utc_day("event_time"))
        return with_day.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )


def history_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history deduplicated by asset and event time, flagging conflicting duplicates."""
    deduplicated = deduplicate(load_history(spark, data_dir))
    return replace_table(
        deduplicated, f"{resolve_job_dir(spark, out_dir)}/clean_history"
    )


def csv_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the CSV upload into the history, updating existing readings and inserting new ones."""
    history = HistoryTable(spark, resolve_job_dir(spark, out_dir))
    history.create_if_absent(load_history(spark, data_dir))
    history.merge(load(spark, data_dir, "telemetry_csv"))
    return history.read()
