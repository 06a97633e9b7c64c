"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ratemill.sources import schemas

LOADED_AT = datetime(2025, 3, 1, 8)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException so that no job catches it."""


def create_arrow_table(schema: str, rows) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in (column.split() for column in schema.split(","))
    ]
    return pa.table(
        [[row[index] for row in rows] for index in range(len(fields))],
        schema=pa.schema(fields),
    )


def create_df(spark, schema: str, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def rates(spark, rows):
    return create_df(spark, schemas.RATES_SCHEMA, rows)


def read_source_rows(data_dir: str, name: str) -> list[tuple]:
    columns = create_arrow_table(schemas.SOURCE_SCHEMAS[name], []).column_names
    return rows_of(pq.read_table(f"{data_dir}/{name}.parquet", columns=columns))


def write_sources(folder: Path, **rows) -> str:
    """Write one Parquet file per source table with the given rows. Omitted sources are written as empty tables."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.SOURCE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_daily_rates(base: str, target: str, rates, start: date = date(2025, 1, 1)):
    """Build raw rate rows for one currency pair on consecutive days."""
    return [
        (start + timedelta(days=day), base, target, float(rate), LOADED_AT)
        for day, rate in enumerate(rates)
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.SOURCE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet(?)",
                [f"{data_dir}/{name}.parquet"],
            )
        return connection.sql(sql).to_arrow_table()


def rows_of(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, allowing for floating-point error caused by summation order."""
    actual, expected = (
        rows if isinstance(rows, list) else rows_of(rows) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(result_df, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the reference SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark, overrides: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-13)
    return actual == expected


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that compares doubles at low precision first, so floating-point error does not misalign rows."""
    exact = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    rounded = [
        f"{value + 0.0:.8e}" if isinstance(value, float) else repr(value)
        for value in row
    ]
    return (
        exact,
        rounded,
        [f"{value + 0.0:.12e}" for value in row if isinstance(value, float)],
    )
