"""Helpers to compute expected values with DuckDB and NumPy and compare them with Spark results."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from functools import cache
from io import StringIO

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulscope.schemas import TABLE_SCHEMAS
from haulscope.sources.tables import table_path


@cache
def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and cache the result."""
    return run_query(sql, data_dir)


def run_query(sql: str, data_dir: str, **extra_tables: DataFrame) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and any extra Spark DataFrames."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, df in extra_tables.items():
            conn.register(name, df.toArrow())
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps in UTC."""
    columns = (column.to_pylist() for column in _to_arrow(result).columns)
    return _sort_rows(zip(*columns, strict=True))


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match ``expected`` in any order, within floating-point tolerance."""
    _assert_approx_equal(collect_sorted_rows(result), _sort_rows(expected))


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query."""
    actual = _to_arrow(result)
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    _assert_approx_equal(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def pairwise_distances_km(
    positions: np.ndarray, other_positions: np.ndarray
) -> np.ndarray:
    """Compute the haversine distance matrix between two arrays of (latitude, longitude) rows."""
    (lat, lon), (other_lat, other_lon) = (
        np.radians(positions).T[:, :, None],
        np.radians(other_positions).T,
    )
    lon_term = np.cos(lat) * np.cos(other_lat) * np.sin((other_lon - lon) / 2) ** 2
    haversine = np.minimum(np.sin((other_lat - lat) / 2) ** 2 + lon_term, 1)
    return 2 * 6371.0088 * np.arcsin(np.sqrt(haversine))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _assert_approx_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_approx_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _is_approx_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so floating-point error does not reorder rows."""

    def sort_key(row: tuple) -> tuple[list[str], list[str]]:
        exact_values = [str(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)
