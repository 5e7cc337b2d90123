"""Helpers to convert rows between Python, Spark and DuckDB and compare their values and types."""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import plain_sql
from tallyhouse.sources.schema import SCHEMAS


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it requires no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL over views of the tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def expected_result(folder: Path | str, query_name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    return run_sql(folder, plain_sql.load_statement(query_name))


def sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted with nulls first."""
    return sorted(
        _iter_tuples(data),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    actual_columns, expected_columns = (
        [(field.name, str(field.type)) for field in data.schema]
        for data in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"columns differ: {set(actual_columns) ^ set(expected_columns)}"
    if pa.float64() in expected.schema.types:
        assert sorted_tuples(actual) == [
            tuple(map(_approx_if_float, row)) for row in sorted_tuples(expected)
        ]
        return
    actual_counts = Counter(_iter_tuples(actual))
    expected_counts = Counter(_iter_tuples(expected))
    extra = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not extra and not missing, f"unexpected rows {extra}, missing rows {missing}"


def _iter_tuples(data: DataFrame | pa.Table) -> Iterator[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
