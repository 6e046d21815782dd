"""Helpers for reading input tables and writing job results as Parquet."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from haulscope.schemas import TABLE_SCHEMAS
from haulscope.sources.files import FileSystemClient


def table_path(data_dir: str, table_name: str) -> str:
    """Return an input table's path in ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the input tables in :data:`~haulscope.schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).filter(lit(False))


def create_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not exist, and return the written table."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return the written table."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_table_with_count(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Run :func:`replace_table` and count the rows during the write, avoiding a second scan."""
    observation = Observation()
    written_df = replace_table(
        rows.observe(observation, count("*").alias("rows")), path
    )
    return written_df, observation.get["rows"]


def write_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Rebalancing writes one file per small partition and splits large partitions across tasks.
    """
    (
        rows.hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def collect_distinct_days(rows: DataFrame) -> list[date]:
    """Collect distinct non-null ``day`` values. Size is bounded by date range, not row count."""
    days_df = rows.select("day").filter(col("day").isNotNull()).distinct()
    return sorted(row.day for row in days_df.collect())


def read_day_partitions(
    spark: SparkSession, path: str, days: Iterable[date], schema: StructType
) -> DataFrame:
    """Read the given ``day`` partitions without listing the files of any other partition."""
    partition_names = {f"day={day.isoformat()}" for day in days}
    partition_dirs = [
        f"{path}/{name}"
        for name in FileSystemClient(spark).names_in(path)
        if name in partition_names
    ]
    if not partition_dirs:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_dirs)
        .select(schema.names)
    )
