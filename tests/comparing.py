"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "train_lines",
    "test_lines",
    "csv_lines",
    "scored_lines",
    "predicted_lines",
    "fold_scores",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as plain tuples."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def values_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``id``."""
    return [
        value
        for _, value in sorted(to_tuples(df.select("id", column)), key=lambda r: r[0])
    ]


def area_under_roc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance=1e-9
):
    """Assert rows match in any order, with floats within a relative or absolute ``tolerance``."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        is_match = row == expected_row or all(
            _close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        )
        assert is_match, f"{row} differs from {expected_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str):
    """Assert that ``actual`` has the same columns, types and rows as the DuckDB query result."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual_table.column_names == expected.column_names
    assert (
        actual_table.schema.types == expected.schema.types
    ), f"{actual_table.schema} is not {expected.schema}"
    assert_same_rows(actual_table, to_tuples(expected))


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
