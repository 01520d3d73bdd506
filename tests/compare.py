"""Compare results ignoring row order, with a tolerance for floating-point columns only."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
):
    """Assert that both inputs have the same columns, types and rows. NaN equals NaN but not null."""
    actual = _as_arrow(actual)
    if isinstance(expected, list):
        assert all(set(actual.column_names) <= set(row) for row in expected)
        expected = pa.Table.from_pylist(expected, actual.schema)
    expected = _as_arrow(expected)
    assert _layout(actual) == _layout(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if len(
            mismatches := np.flatnonzero(~_equality_mask(actual[name], expected[name]))
        ):
            actual_row, expected_row = (
                t.slice(mismatches[0], 1).to_pylist() for t in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows: {actual_row} != {expected_row}"
            )


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return (
        "instant"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _equality_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if not pa.types.is_floating(actual.type):
        if actual.equals(expected):
            return np.ones(len(actual), bool)
        return np.array(
            [a == e for a, e in zip(actual.to_pylist(), expected.to_pylist())], bool
        )
    is_close = np.isclose(
        actual.to_numpy(),
        expected.to_numpy(),
        RELATIVE_TOLERANCE,
        ABSOLUTE_TOLERANCE,
        equal_nan=True,
    )
    return is_close & (actual.is_null().to_numpy() == expected.is_null().to_numpy())
