"""Helpers for creating Parquet test tables and comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from typing import Any, Self

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlens.catalog import Query
from eventlens.plain_sql import plain_sql
from eventlens.sources.tables import TABLE_SCHEMAS, from_rows

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}


class Tables:
    """A directory of Parquet tables that both Spark and DuckDB can read."""

    def __init__(self, directory: Path) -> None:
        self.path = str(directory)
        self._database = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self._database.read_parquet(f"{directory}/{name}.parquet").create_view(name)

    @classmethod
    def create(cls, directory: Path, **rows: list[dict]) -> Self:
        """Write every table as Parquet; tables omitted from ``rows`` are written empty."""
        for name, ddl in TABLE_SCHEMAS.items():
            fields = (column.split() for column in ddl.split(", "))
            schema = pa.schema(
                (field, _ARROW_TYPES[data_type]) for field, data_type in fields
            )
            table = pa.Table.from_pylist(rows.get(name, []), schema)
            pq.write_table(table, directory / f"{name}.parquet")
        return cls(directory)

    def rows(self, name: str) -> list[dict]:
        """Return the rows of the named table or reference SQL query."""
        return self.stated(name).to_pylist()

    def stated(self, name: str) -> pa.Table:
        """Return the named table or reference SQL result as an Arrow table."""
        statement = f"FROM {name}" if name in TABLE_SCHEMAS else plain_sql(name)
        return self._database.sql(statement).to_arrow_table()


def make_table_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the given table's schema, filling missing columns with null."""
    return from_rows(spark, list(rows), TABLE_SCHEMAS[table])


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, matching values to columns by position."""
    names = StructType.fromDDL(schema).names
    return from_rows(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Normalize rows to hashable tuples and count the occurrences of each."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(map(_comparable, rows))


def assert_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"unexpected: {extra[:5]}, missing: {missing[:5]}"


def assert_matches_sql(
    spark: SparkSession, tables: Tables, query: Query, name: str = ""
) -> None:
    """Assert that the query result is non-empty and matches its reference SQL's columns and rows."""
    actual = query(spark, tables.path)
    expected = tables.stated(name or query.__name__)
    assert actual.columns == expected.column_names
    assert expected.num_rows
    assert_rows(actual, expected)


def parametrize_queries(*queries: Query) -> pytest.MarkDecorator:
    """Run a test once per ``query``."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def _comparable(value: Any) -> Any:
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return _comparable(tuple(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_comparable, value))
    return value
