"""Helpers for comparing Spark results with DuckDB SQL results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from voltrail.plans.catalog import with_shared_definitions


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str | Path, statement: str) -> pd.DataFrame:
    """Run a statement with the shared SQL definitions in scope and return a pandas DataFrame."""
    return run_sql(data_dir, with_shared_definitions(statement)).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance, as summation order may vary."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual.select(exact_columns).to_pylist(),
        expected.select(exact_columns).to_pylist(),
    ):
        assert actual_row == expected_row, f"{actual_row} != {expected_row}"
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 1e-9, 1e-7, err_msg=name
        )
