"""SparkSession setup, library configuration and shared storage for intermediate data."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

ROWS_PER_SLICE = "spark.haulscope.rowsPerSlice"
MAX_BROADCAST_BYTES = "spark.haulscope.maxBroadcastBytes"

_SETTING_DEFAULTS = {ROWS_PER_SLICE: 50_000, MAX_BROADCAST_BYTES: 256 * 1024 * 1024}

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this lets timestamp filters skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column operation takes longer than a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Without this, a small cached result keeps all its shuffle partitions and is written as tiny files.
_COALESCE_CACHED_PARTITIONS_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_MAX_SIZE_ESTIMATE_BYTES = 2**128


def build_session(
    app_name: str = "haulscope",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**_SESSION_DEFAULTS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a haulscope setting from the session config, or its default if unset."""
    return int(spark.conf.get(key, str(_SETTING_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="haulscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_job_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return a job's output directory: ``out_dir`` if given, else a new path in shared storage."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{get_shared_dir(spark)}/haulscope-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to storage that survives executor loss, truncating lineage."""
    spark = rows.sparkSession
    get_shared_dir(spark)
    checkpointed_df = rows.checkpoint()
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop the
    # number of digits would grow exponentially, until planning takes longer than execution.
    query_execution = checkpointed_df._jdf.queryExecution()
    if query_execution.analyzed().stats().sizeInBytes() < _MAX_SIZE_ESTIMATE_BYTES:
        return checkpointed_df
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), checkpointed_df._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Run :func:`materialize` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(rows.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost blocks are recomputed.

    The cache is populated eagerly so that concurrent readers do not each compute it.
    """
    with overridden(rows.sparkSession, _COALESCE_CACHED_PARTITIONS_CONF):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
