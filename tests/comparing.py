"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row order."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoistway.storage import tables

# JSON columns, compared without regard to whitespace or key order.
JSON_COLUMNS = ("details",)


def run_sql(snapshot_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``snapshot_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table in tables.ALL:
            path = Path(table.path(snapshot_dir))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Floats use a tolerance to allow for summation order."""
    actual, expected = _normalise_table(actual), _normalise_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
            )
            is_equal &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            is_equal = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: "
            f"{actual.take(mismatches[:2]).to_pylist()} != {expected.take(mismatches[:2]).to_pylist()}"
        )


def _normalise_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(column.type) and column.type.tz:
            column = column.cast(pa.timestamp("us", "UTC"))
        elif name in JSON_COLUMNS:
            column = pa.array(
                [
                    json.dumps(json.loads(text), sort_keys=True)
                    for text in column.to_pylist()
                ],
                pa.string(),
            )
        elif pa.types.is_nested(column.type):
            column = pa.array(map(repr, column.to_pylist()), pa.string())
        columns[name] = column
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])
