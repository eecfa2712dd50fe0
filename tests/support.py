"""Helpers for writing small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gavelpoint.operators import ordered
from gavelpoint.session import defaults
from gavelpoint.sources import files
from gavelpoint.sources.schemas import SCHEMAS

INPUT_TABLES = [name for name in SCHEMAS if name != "threshold"]
START = datetime(2025, 1, 1, tzinfo=UTC)


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def amount(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def write_table(path: Path, name: str, rows: list[dict]) -> str:
    """Write rows to Parquet with the table's schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), path)
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for name in INPUT_TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_tables(folder: Path | str, *names: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in names
    }


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(_cast_to_utc(column).to_pylist() for column in table.columns)))


def select_columns(rows: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(row.get(column) for column in columns) for row in rows]


def run_sql(folder: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            conn.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and rounding floats to six decimal places."""

    def count_rows(rows: list[tuple]) -> Counter:
        return Counter(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_rows = count_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = count_rows(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


@contextmanager
def finely_sliced(spark: SparkSession):
    """Lower the skew thresholds so that any key with more than 12 rows is a hot key."""
    limits = {"SLICES_PER_TASK": 10_000, "MIN_TABLE_SLICES": 1, "MIN_KEY_SLICES": 1}
    with mock.patch.multiple(ordered, **limits):
        with defaults(spark, {ordered.MIN_SLICE_ROWS_SETTING: "12"}):
            yield


@contextmanager
def stopped_at_commit(number: int):
    """Make a job fail after writing the data of its ``number``-th commit, but before publishing."""
    create_text = files.create_text
    attempts = iter(range(1, 1000))

    def failing_create_text(*args):
        if next(attempts) == number:
            raise OSError("stopped on purpose")
        create_text(*args)

    with mock.patch.object(files, "create_text", failing_create_text):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )
