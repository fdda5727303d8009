"""Tests for CLI commands and exit codes on a small dataset."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marginloom import cli
from marginloom.sources.tables import Table
from tests.shop import as_arrow, make_order, make_return
from tests.support import assert_row_values, collect_one


def run(spark, *args: object) -> int:
    return cli.run(spark, cli.parse([str(arg) for arg in args]))


def test_stream_processes_available_data_and_exits(spark, tmp_path):
    (tmp_path / "raw_orders").mkdir()
    pq.write_table(
        as_arrow("raw_orders", [make_order(), make_order()]),
        tmp_path / "raw_orders/1.parquet",
    )
    assert run(spark, "stream", "purchases", tmp_path, tmp_path / "live") == 0
    assert_row_values(
        collect_one(Table(spark, str(tmp_path / "live/table")).read()), submissions=2
    )
