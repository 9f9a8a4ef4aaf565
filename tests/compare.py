"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from coverhouse.plain_sql import load_statement
from coverhouse.sources.schemas import SOURCE_TABLES


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_indices = [
        index for index, field in enumerate(table.schema) if field.type != pa.float64()
    ]
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and values match, comparing doubles to nine digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted


def assert_matches_sql(
    actual: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that `actual` matches the reference SQL, which may omit only surrogate keys and hashes."""
    expected = run_sql(load_statement(query_name), data_dir)
    extra_columns = [
        column for column in actual.columns if column not in expected.column_names
    ]
    assert all(
        column.endswith("_key") or column == "fingerprint" for column in extra_columns
    )
    assert_tables_equal(actual.drop(*extra_columns), expected)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or tuples for multiple columns, with nulls last."""
    rows = _sorted_rows(df.selectExpr(*columns).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
