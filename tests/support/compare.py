"""Helpers for comparing results regardless of row order and running reference SQL on a data folder."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from revtally.plans.catalog import get_reference_sql
from revtally.sources.tables import SCHEMAS


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            file_pattern = (
                table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(f"create view {name} as select * from '{file_pattern}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so floating-point error cannot reorder distinct rows."""
    exact_keys = [
        (True, 0) if v is None or isinstance(v, float) else (False, v) for v in row
    ]
    return (*exact_keys, *[v if isinstance(v, float) else math.inf for v in row])


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-9)
    return found == expected


def assert_same_rows(
    found: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows in any order, counting duplicates. Floats use a tolerance."""
    found, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (found, expected)
    )
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} is not {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def values(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a DataFrame into a dict that maps `key_col` to `value_col`."""
    return dict(df.select(key_col, value_col).collect())


def assert_matches_sql(result: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that a job's result has the same columns and rows as its reference SQL."""
    columns, rows = run_sql(data_dir, get_reference_sql(job_name))
    assert result.columns == columns, f"{result.columns} are not {columns}"
    assert_same_rows(result, rows)
