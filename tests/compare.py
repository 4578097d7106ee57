"""Helpers for comparing a job's result with its reference SQL or with another result."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from aqcast.sources.schemas import INPUT_SCHEMAS
from aqcast.statements import load_sql_statements

STATEMENTS = load_sql_statements()


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view of each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql_statement(name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL statement in DuckDB and return the result."""
    return database(str(data_dir)).sql(STATEMENTS[name]).to_arrow_table()


def read_committed_rows(output_dir: Path | str, table: str) -> list[dict]:
    """Read the committed rows of an append-only table directly from Parquet, bypassing aqcast."""
    files = Path(output_dir, table).glob("commit=*/**/*.parquet")
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def published(output_dir: Path | str, topic: str) -> list[dict]:
    """Return the decoded payloads in a topic's log."""
    return [
        json.loads(row["payload"])
        for row in read_committed_rows(output_dir, f"topics/{topic}")
    ]


def request_keys(rows: Iterable[Mapping]) -> list[tuple]:
    """Return the sorted (city, request time) keys of rows or messages, including duplicates."""
    return sorted(
        (row["id_location"], datetime.fromisoformat(str(row["request_time"])))
        for row in rows
    )


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if left.equals(right):
            continue
        if pa.types.is_floating(left.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-9, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        first_mismatch = int(matches.argmin())
        assert matches.all(), (
            f"{name} differs in {(~matches).sum()} rows, first in\n"
            f"{actual.slice(first_mismatch, 1).to_pylist()}\n{expected.slice(first_mismatch, 1).to_pylist()}"
        )
