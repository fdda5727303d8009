"""Shared test helpers for the Spark session, sample data and result comparison with DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from marginloom.session import open_session
from marginloom.sources.inputs import INPUTS
from tests import crosscheck


def start_spark() -> SparkSession:
    """Start a local Spark session tuned for many small queries."""
    spark = open_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=768m"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            # Some tests lose shuffle output on purpose, far more often than a cluster would.
            "spark.stage.maxConsecutiveAttempts": "100",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def precompute_results(
    request: pytest.FixtureRequest, compute: Callable[[str], pa.Table]
) -> Iterator[dict[str, Future]]:
    """Concurrently compute each ``name`` param of the module's selected tests. Use in a fixture."""
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(compute, name) for name in names}
        pool.shutdown(cancel_futures=True)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


class DuckDBOracle:
    """Runs reference SQL in DuckDB over the input tables, materializing each relation once."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        self._computed: set[str] = set()
        for table in INPUTS:
            self.connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                table
            )

    def __getitem__(self, relation: str) -> pa.Table:
        return self.ask(f"SELECT * FROM {relation}")

    def ask(self, query: str) -> pa.Table:
        for name in crosscheck.resolve_dependencies(query):
            if name not in self._computed:
                self.connection.execute(
                    f"CREATE TABLE {name} AS {crosscheck.get_relation_sql(name)}"
                )
                self._computed.add(name)
        return self.connection.sql(query).to_arrow_table()


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as a list of dictionaries."""
    if isinstance(data, DataFrame):
        return [row.asDict() for row in data.collect()]
    return data.to_pylist()


def collect_one(df: DataFrame) -> dict:
    """Collect the only row as a dictionary, failing unless there is exactly one."""
    (row,) = collect_dicts(df)
    return row


def collect_by_key(data: DataFrame | pa.Table, *key_columns: str) -> dict:
    """Collect the rows into a dictionary indexed by key, asserting that the key is unique."""
    rows = collect_dicts(data)
    rows_by_key = {
        (
            tuple(row[k] for k in key_columns)
            if key_columns[1:]
            else row[key_columns[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def round_half_up(value: Fraction, places: int) -> Decimal:
    """Round half away from zero."""
    digits = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(digits if value >= 0 else -digits).scaleb(-places)


def assert_row_values(row: dict, **expected: object) -> None:
    """Assert that the row has the expected values. Decimals may be passed as strings."""
    expected_values = {
        column: Decimal(value) if isinstance(row[column], Decimal) and value else value
        for column, value in expected.items()
    }
    actual_values = {column: row[column] for column in expected}
    assert (
        actual_values == expected_values
    ), f"{actual_values}, expected {expected_values}"


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order. Only doubles get a small tolerance."""
    assert _get_column_names(actual) == _get_column_names(expected)
    actual_rows, expected_rows = (
        sorted(collect_dicts(data), key=_sort_key) for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            c: (row[c], expected_row[c])
            for c in row
            if not _values_match(row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in {row}"


def _get_column_names(data: DataFrame | pa.Table) -> list[str]:
    return data.columns if isinstance(data, DataFrame) else data.column_names


def _sort_key(row: dict) -> list:
    exact_values = (
        None if isinstance(value, float) else value for value in row.values()
    )
    return [(value is None, value) for value in exact_values]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
