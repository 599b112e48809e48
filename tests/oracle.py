"""Helpers for running DuckDB SQL on a data directory and comparing the results with Spark output."""

import math
from collections import Counter
from datetime import datetime

import duckdb
import pyarrow as pa

from lorelake.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns and rows, ignoring row order and small floating-point errors."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    actual_keys, expected_keys = (
        Counter(key for key, _ in rows) for rows in (actual_rows, expected_rows)
    )
    extra = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"
    for (key, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        all_close = all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            for a, b in zip(actual_floats, expected_floats)
        )
        assert all_close, (key, actual_floats, expected_floats)


def _rows(table: pa.Table) -> list[tuple[str, list[float]]]:
    """Return sorted (key, floats) pairs, one per row, where the key serializes the row's non-float values."""

    def normalize(value):
        return (
            "~"
            if isinstance(value, float)
            else value.timestamp() if isinstance(value, datetime) else value
        )

    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(
        (repr([normalize(v) for v in row]), [v for v in row if isinstance(v, float)])
        for row in rows
    )
