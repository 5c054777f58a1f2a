"""Compare a Spark result with a DuckDB query over the same tables."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "taxi_trips",
    "trip_deliveries",
    "trip_arrivals",
    "location_trips",
    "taxi_zones",
    "dataset_files",
)


def run_sql(data_dir: str, sql: str, tables: Sequence[str] = TABLES) -> pa.Table:
    """Run ``sql`` in DuckDB over ``tables``, each a Parquet file or directory in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, data_dir: str, sql: str, tables: Sequence[str] = TABLES
) -> None:
    assert_same_rows(result.toArrow(), run_sql(data_dir, sql, tables))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-8, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"
