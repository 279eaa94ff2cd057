"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pandas.testing import assert_frame_equal
from pyspark.sql import DataFrame

from tickloom.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the input tables that exist in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return pa.table(connection.sql(sql))


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows of `columns` (default: all), sorted ascending with nulls first and tz-aware timestamps in UTC."""
    table = _to_arrow(result)
    values = [
        map(_to_utc, table[name].to_pylist()) for name in columns or table.column_names
    ]
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def sorted_values(result: DataFrame | pa.Table, column: str) -> list:
    """Return the values of `column` in ascending order."""
    return [value for (value,) in sorted_rows(result, column)]


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return result._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query result."""
    assert_same_rows(result, run_sql(sql, data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, tolerating floating-point error caused by summation order."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _columns(actual) == _columns(expected)
    assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-12
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _to_utc(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _columns(table: pa.Table) -> list[tuple]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        return (
            "instant"
            if getattr(arrow_type, "tz", None)
            else str(arrow_type).replace("large_", "")
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Cast non-float columns to strings and sort, with floats as the last keys so rounding cannot reorder rows."""

    def normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        return column if pa.types.is_floating(column.type) else column.cast(pa.string())

    normalized = pa.table(
        [normalize_column(column) for column in table.columns], table.column_names
    )
    sort_fields = sorted(
        normalized.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return normalized.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()
