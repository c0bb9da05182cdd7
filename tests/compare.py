"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

INPUTS = (
    "markets_raw",
    "books_raw",
    "spot_raw",
    "catalog_pages",
    "token_books",
    "spot_depth",
    "landed_json",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Register the input tables in `data_dir` as DuckDB views and run a SQL statement against them."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for name in INPUTS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _plain(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        index
        for index, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    float_indices = [
        index for index in range(table.num_columns) if index not in non_float_indices
    ]

    def sort_key(row: tuple) -> tuple:
        rounded_floats = [
            -math.inf if row[index] is None else round(row[index], 7)
            for index in float_indices
        ]
        return [repr(row[index]) for index in non_float_indices], rounded_floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats within a tolerance."""
    actual = _plain(actual)
    expected = _plain(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n\nis not\n\n{expected.schema}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row}\nis not\n{expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
