"""Helpers for comparing Spark results with DuckDB and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_sql(source, query):
    """Run a DuckDB query against the source tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(df, source, query):
    """Assert that a DataFrame has the same columns, types and rows as the query result."""
    assert_tables_equal(df.toArrow(), run_sql(source, query))


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables are equal, ignoring row order, with a relative tolerance of 1e-9 for floats."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert list(actual.schema) == list(expected.schema)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-15, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def collect_sorted_rows(df, *columns):
    """Collect a small DataFrame as sorted tuples, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _normalize_table(table):
    """Expand fixed-length arrays into columns, cast timestamps to naive UTC and sort the rows."""
    for name in [field.name for field in table.schema if pa.types.is_list(field.type)]:
        for position, values in enumerate(zip(*table[name].to_pylist(), strict=True)):
            table = table.append_column(f"{name}[{position}]", pa.array(values))
        table = table.drop_columns(name)
    types = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    table = table.cast(pa.schema(types))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
