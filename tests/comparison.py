"""Helpers for comparing a DataFrame with a DuckDB reference query over the same tables."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallyroll.schemas import INPUT_TABLES


def get_sample_folder(name: str) -> str:
    """Return the path to a folder of sample tables, or skip the calling test if TEST_DATA_DIR is unset."""
    return str(
        Path(
            os.environ.get("TEST_DATA_DIR")
            or pytest.skip("TEST_DATA_DIR names no sample tables")
        )
        / name
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


def _sorted(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual = _sorted(result_df.toArrow())
    expected = _sorted(connect(data_dir).sql(sql).to_arrow_table())
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name, data_type in zip(actual.schema.names, actual.schema.types):
        if pa.types.is_floating(data_type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs: {actual_row} != {expected_row}")
