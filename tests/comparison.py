"""Helpers for comparing results with expected rows and DuckDB query results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every table in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``df`` is collected, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_files(df: DataFrame) -> list[int]:
    """Return the number of files each Parquet scan reads after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return [scan.selectedPartitions().totalNumberOfFiles() for scan in scans]


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting lists and structs to tuples and timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        _plain(row) for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = (
        collect_rows(actual) if isinstance(actual, DataFrame) else map(_plain, actual)
    )
    actual_rows = sorted(actual_rows, key=_sort_key)
    expected_rows = sorted(map(_plain, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir) -> None:
    """Assert that a result's schema and rows match a DuckDB query over the same tables."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _normalize_type(actual.schema) == _normalize_type(expected.schema)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, column_name: str) -> None:
    if pa.types.is_list(actual.type):
        _assert_same_values(
            actual.value_lengths(), expected.value_lengths(), column_name
        )
        _assert_same_values(actual.flatten(), expected.flatten(), column_name)
    elif pa.types.is_struct(actual.type):
        for field_arrays in zip(actual.flatten(), expected.flatten()):
            _assert_same_values(*field_arrays, column_name)
    else:
        assert actual.is_null() == expected.is_null(), f"nulls differ in {column_name}"
        values = [array.to_numpy(zero_copy_only=False) for array in (actual, expected)]
        if pa.types.is_floating(actual.type):
            np.testing.assert_allclose(
                *values, rtol=1e-9, atol=1e-12, err_msg=column_name
            )
        else:
            np.testing.assert_array_equal(*values, err_msg=column_name)


def _normalize_type(data_type):
    if isinstance(data_type, (pa.Schema, pa.StructType)):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_plain, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value) -> str:
    if isinstance(value, tuple):
        return "(" + ",".join(map(_sort_key, value)) + ")"
    return "" if isinstance(value, float) else repr(value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
