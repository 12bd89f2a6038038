"""Helpers to compare a Spark result with its DuckDB reference query."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlens.sources import schemas


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, least_rows: int = 0
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    with connect_duckdb(data_dir) as connection:
        expected = _normalize_table(connection.sql(query).to_arrow_table())
    assert expected.num_rows >= least_rows, "the tables give this job nothing to do"
    actual = _normalize_table(df.toArrow())
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


def _normalize_table(table: pa.Table) -> pa.Table:
    types = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
