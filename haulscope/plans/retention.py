"""Limit history growth by rolling up old readings into daily totals per asset."""

import logging
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    lit,
    substring_index,
    zeroifnull,
)
from pyspark.sql.types import StructType

from haulscope.functions.clock import date_literal, utc_day
from haulscope.functions.rules import is_delayed
from haulscope.operators.skew import Lookup
from haulscope.plans.readings import load_history
from haulscope.plans.scores import scores_from_totals, merge_totals_aggs
from haulscope.schemas import TABLE_SCHEMAS
from haulscope.session import resolve_job_dir
from haulscope.sources.files import FileSystemClient, OwnedDirCleaner
from haulscope.sources.tables import create_table, create_empty_df

log = logging.getLogger(__name__)

RETAIN_FROM = datetime(2024, 2, 19, tzinfo=UTC)

_KEY = ["day", "asset_id"]
_TOTALS_SCHEMA = (
    "day date, asset_id string, readings bigint, delays bigint, utilization_n bigint, "
    "utilization_sum double, wait_n bigint, wait_sum bigint"
)


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Compute additive counts and unrounded sums per ``day`` and asset. Null sums become 0."""
    return readings.groupBy(_KEY).agg(
        count("*").alias("readings"),
        count_if(is_delayed()).alias("delays"),
        count("asset_utilization").alias("utilization_n"),
        zeroifnull(F.sum("asset_utilization")).alias("utilization_sum"),
        count("waiting_time").alias("wait_n"),
        zeroifnull(F.sum("waiting_time")).alias("wait_sum"),
    )


class TieredHistory:
    """Two-tier history: raw rows partitioned by UTC day in ``readings``, rollups in ``expired``.

    Each expiry commits its totals and a manifest of the files they replace in a single rename. A
    reading therefore counts in exactly one tier even if a run is interrupted, and a late-arriving
    file for an expired day is rolled up by the next run. ``readings`` is append-only: files may be
    added but not rewritten. Only a single writer is supported.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._own = OwnedDirCleaner(spark)
        self._folder = base_dir
        self._path = f"{base_dir}/readings"
        self._expired_path = f"{base_dir}/expired"

    def create_if_absent(self, readings: DataFrame) -> None:
        """Initialize the history with a copy of ``readings`` if it does not exist yet."""
        if not self._files.exists(self._path):
            staging_dir = self._draft()
            with_day = readings.withColumn("day", utc_day("event_time"))
            with_day.hint("rebalance", "day").write.partitionBy("day").parquet(
                staging_dir
            )
            partition_paths = (
                f"{self._path}/{name}" for name in self._files.names_in(staging_dir)
            )
            with self._own.creating(*partition_paths):
                self._files.rename(staging_dir, self._path)

    def expire(self, cutoff_date: date) -> None:
        """Roll up readings before ``cutoff_date`` into totals. Rows without a timestamp are kept.

        Expired partitions are deleted if this instance wrote them; :meth:`obsolete` lists the rest.
        """
        to_expire = self._unexpired().filter(col("day") < date_literal(cutoff_date))
        if not to_expire.isEmpty():
            staging_dir = self._draft()
            create_table(compute_daily_totals(to_expire), f"{staging_dir}/totals")
            create_table(to_expire.select("file").distinct(), f"{staging_dir}/files")
            commit_id = len(
                self._files.names_in(self._files.create_folder(self._expired_path))
            )
            self._files.rename(staging_dir, f"{self._expired_path}/{commit_id}")
        for path in self.obsolete():
            self._own.remove_if_own(path)

    def obsolete(self) -> list[str]:
        """List the paths of fully expired partitions, which their owner can safely delete."""
        listing = self._spark.read.format("binaryFile").load(
            self._path, recursiveFileLookup=True
        )
        files = listing.select(substring_index("path", "/", -2).alias("file"))
        expired_partitions = (
            files.join(
                self._expired_files().withColumn("is_expired", lit(True)),
                "file",
                "left",
            )
            .groupBy(substring_index("file", "/", 1).alias("name"))
            .agg(every(col("is_expired").isNotNull()).alias("is_expired"))
            .filter("is_expired")
        )
        return sorted(
            f"{self._path}/{row.name}" for row in expired_partitions.collect()
        )

    def readings(self) -> DataFrame:
        """Return the unexpired raw readings with their ``day`` partition column."""
        return self._unexpired().drop("file")

    def tiers(self) -> DataFrame:
        """Return totals per day and asset, with ``tier`` "summary" if expired and "raw" if not."""
        expired = self._expired("totals", _TOTALS_SCHEMA)
        sums = (F.sum(name).alias(name) for name in expired.columns if name not in _KEY)
        summaries = (
            expired.groupBy(_KEY).agg(*sums).select(lit("summary").alias("tier"), "*")
        )
        return summaries.union(
            compute_daily_totals(self.readings()).select(lit("raw"), "*")
        )

    def scores(self) -> DataFrame:
        """Compute asset scores across both tiers. Expiry does not affect the result."""
        totals = self.tiers().withColumnRenamed("utilization_n", "utilization_count")
        return scores_from_totals(totals.groupBy("asset_id").agg(*merge_totals_aggs()))

    def _unexpired(self) -> DataFrame:
        reader = self._spark.read.schema(f"{TABLE_SCHEMAS['telemetry']}, day date")
        relative_path = substring_index("_metadata.file_path", "/", -2)
        stored = reader.parquet(self._path).withColumn("file", relative_path)
        return Lookup(self._expired_files(), ["file"]).attach(
            stored, "anti", ["reading_id"]
        )

    def _expired_files(self) -> DataFrame:
        return self._expired("files", "file string")

    def _expired(self, table_name: str, schema: str) -> DataFrame:
        if not self._files.names_in(self._expired_path):
            return create_empty_df(self._spark, StructType.fromDDL(schema))
        return self._spark.read.schema(schema).parquet(
            f"{self._expired_path}/*/{table_name}"
        )

    def _draft(self) -> str:
        return f"{self._folder}/_draft-{uuid4().hex}"


def history_retention_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = RETAIN_FROM,
) -> DataFrame:
    """Roll up old readings into daily totals that preserve the asset scores.

    Expires the full UTC days before ``cutoff`` in the history under ``out_dir``, which is copied
    from ``data_dir`` on the first run. The job deletes expired partitions written by this run and
    logs those left by earlier runs.
    """
    history = TieredHistory(spark, resolve_job_dir(spark, out_dir))
    history.create_if_absent(load_history(spark, data_dir))
    history.expire(cutoff.astimezone(UTC).date())
    if obsolete_paths := history.obsolete():
        log.warning(
            "These folders have expired and should be removed: %s",
            " ".join(obsolete_paths),
        )
    return history.tiers()
