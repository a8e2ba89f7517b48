"""Compare results regardless of row order, with a tolerance for floating-point rounding."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortqc.equivalent_sql import prepend_ctes
from cohortqc.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement over the study tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            path_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{path_glob}')"
            )
        return pa.table(connection.sql(statement))


def query_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a statement that may reference the library's CTEs and return its sorted rows."""
    return to_sorted_rows(run_sql(prepend_ctes(statement), data_dir))


def query_dense_rows(statement: str, data_dir: str) -> list[tuple]:
    """Like ``query_rows``, but read the densely sequenced ``dense_lines`` instead of ``gvcf_lines``."""
    statement = prepend_ctes(statement).replace("gvcf_lines", "dense_lines")
    return to_sorted_rows(run_sql(statement, data_dir))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted deterministically by value."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order. ``expected`` is a table or an iterable of tuples."""
    is_table = isinstance(expected, DataFrame | pa.Table)
    expected_rows = (
        to_sorted_rows(expected)
        if is_table
        else sorted(map(tuple, expected), key=_sort_key)
    )
    actual_rows = to_sorted_rows(actual)
    for row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(row, expected_row, strict=True)
        is_match = row == expected_row or all(
            _is_close(*pair, tolerance) for pair in pairs
        )
        assert is_match, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of the SQL statement."""
    actual = actual_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows_equal(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if (
        left is None
        or right is None
        or not (isinstance(left, float) or isinstance(right, float))
    ):
        return left == right
    return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
