"""Helpers for building small test corpora. All texts, pages and URLs are synthetic."""

import random
import re
from collections.abc import Iterable
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from haulscope.sources.tables import table_path
from tests.comparison import assert_rows_equal, collect_sorted_rows

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

# Column names that collide with the operators' intermediate columns or require quoting.
CONFLICTING_COLUMNS = (
    "row variant places spans identity words start length window hash fingerprint copy origin "
    "size key range weight taken target count token label content capture original payload host "
    "address dimension shard with.dot"
).split()


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing values with null."""
    columns = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the named schema, spread over several partitions."""
    return spark.createDataFrame(make_arrow_table(table_name, rows)).repartition(3)


def write_corpus(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    distinct_df = df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct()
    assert collect_sorted_rows(distinct_df) == [tuple(CONFLICTING_COLUMNS)]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def run_query(sql: str, data_dir: str, **extra_tables: DataFrame) -> pa.Table:
    """Run a DuckDB query over the corpus tables in ``data_dir`` and any extra Spark DataFrames."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, df in extra_tables.items():
            conn.register(name, df.toArrow())
        return conn.sql(sql).to_arrow_table()


def assert_tables_equal(result: DataFrame, expected: pa.Table) -> None:
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, collect_sorted_rows(expected))


def get_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file and checkpoint part file."""
    shuffle_files = Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*")
    sizes = {}
    for path in [
        *shuffle_files,
        *Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"),
    ]:
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def count_bytes_added(spark: SparkSession, sizes_before: dict[Path, int]) -> int:
    return sum(
        size for path, size in get_file_sizes(spark).items() if path not in sizes_before
    )
