"""Table comparison helpers that ignore row order and tolerate floating-point rounding errors."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Context, Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fillscope.queries.plain_sql import build_statement
from fillscope.schemas import TABLE_SCHEMAS


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC and notionals to numbers."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(map(_normalize_value, row.values())) for row in arrow_table.to_pylist()
    ]


def open_duckdb(
    data_dir: str | None = None, **tables: pa.Table
) -> duckdb.DuckDBPyConnection:
    """Open a connection with a view per table in ``data_dir``, overridden by any in ``tables``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLE_SCHEMAS if data_dir else ():
        if name not in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name, table in tables.items():
        connection.register(name, table)
    return connection


def assert_matches_sql(
    actual: DataFrame, name: str, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that ``actual`` has the same columns and rows as the named reference SQL query."""
    expected = connection.sql(build_statement(name))
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    left, right = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for actual_row, expected_row in zip(left, right):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _normalize_value(value: object) -> object:
    if isinstance(value, dict) and list(value) == ["trillions", "rest"]:
        return Context(prec=60).add(value["trillions"] * 10**12, value["rest"])
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: Sequence) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float | Decimal)]
    return exact, [
        float(f"{value:.9e}") for value in row if isinstance(value, float | Decimal)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if float in (type(found), type(wanted)) and None not in (found, wanted):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted
