"""Compare Spark results with reference SQL run in DuckDB on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame

from tillhouse.datasets.definitions import expand_references
from tillhouse.datasets.tables import TABLE_SCHEMAS, table_path


def run_sql(
    statement: str, data_dir: str | Path | None = None, **tables: pa.Table
) -> pa.Table:
    """Run a SQL statement in DuckDB against a dataset's tables and any tables passed as keyword arguments."""
    statement = expand_references(statement)
    referenced_tables = [
        name for name in TABLE_SCHEMAS if data_dir and name in statement
    ]
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, table in (
            {
                name: parquet.read_table(table_path(data_dir, name))
                for name in referenced_tables
            }
            | tables
        ).items():
            connection.register("incoming", table)
            connection.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
            connection.unregister("incoming")
        return connection.sql(statement).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, ordered: bool = False) -> list[tuple]:
    """Collect the rows as a sorted list of tuples. Set `ordered` to preserve their original order instead."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    return (
        rows
        if ordered
        else sorted(rows, key=lambda row: [_sort_key(value) for value in row])
    )


def sorted_column_values(result: DataFrame, column: str) -> list:
    """Collect a column's values as a sorted list."""
    return [value for (value,) in rows_of(result.select(column))]


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match. Doubles use a tolerance because summation order varies."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    for got, wanted in zip(rows_of(actual, ordered), rows_of(expected, ordered)):
        assert got == wanted or all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    type_names = [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]
    return list(zip(table.column_names, type_names))


def _sort_key(value: object) -> tuple:
    if value is None:
        return (2,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (0, float(f"{value:.9g}"))
    return (0, str(value) if isinstance(value, list | dict) else value)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
