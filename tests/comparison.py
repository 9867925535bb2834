"""Compare Spark results with DuckDB results on the same snapshot."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_duckdb_query(sql: str, folder: str) -> pa.Table:
    """Run a SQL query with each snapshot table registered as a view."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to integers and sort rows in an order that tolerates small floating-point differences."""
    columns = {
        name: column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for name, column in zip(table.column_names, table.columns, strict=True)
    }
    exact = {
        name: column for name, column in columns.items() if column.type != pa.float64()
    }
    downcast = {
        name: column.cast(pa.float32(), safe=False)
        for name, column in columns.items()
        if name not in exact
    }
    sort_keys = pa.table({**exact, **downcast, "row number": np.arange(table.num_rows)})
    return pa.table(columns).take(
        sort_keys.sort_by([(name, "ascending") for name in sort_keys.column_names])[
            "row number"
        ]
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a tolerance; null and NaN are distinct."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in other rows"
        if actual_col.type == pa.float64():
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"
