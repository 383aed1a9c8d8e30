"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardscreen.sources.inputs import EXTRACT_SCHEMAS


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a statement in DuckDB over views of the raw inputs in ``folder``."""
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _canonicalize(table: pa.Table) -> pa.Table:
    """Drop time zones and sort the rows, using floating-point columns as the last sort keys."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    normalized = pa.table(columns, names=table.column_names)
    sort_fields = sorted(
        normalized.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return normalized.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a tolerance."""
    left, right = [
        _canonicalize(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    ]
    assert (
        left.schema == right.schema
    ), f"{left.schema}\n-- differs from --\n{right.schema}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows, not {right.num_rows}"
    for name, actual_col, expected_col in zip(
        left.column_names, left.columns, right.columns
    ):
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-6, equal_nan=True
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal | pc.xor(actual_col.is_null(), expected_col.is_null()).to_numpy()
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in\n"
            f"{left.take(mismatches[:1]).to_pylist()}\nwhich should be\n"
            f"{right.take(mismatches[:1]).to_pylist()}"
        )
