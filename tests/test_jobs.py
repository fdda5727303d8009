"""Tests for scheduled jobs: persisted output, reruns, failure recovery and strict mode."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marginloom.jobs import dashboard, snapshot
from marginloom.jobs.late_returns import MERGED_TABLES, merge_late_returns
from marginloom.plans.store import MartStore
from marginloom.plans.warehouse import Warehouse
from marginloom.sources.tables import Table
from tests.shop import make_return, make_ad_spend
from tests.support import DuckDBOracle, assert_same_rows


class SimulatedJobFailure(Exception):
    """Raised to simulate a failure partway through a job."""


def raise_job_failure(*_: object) -> None:
    raise SimulatedJobFailure


def test_snapshot_round_trips_and_replaces_previous_snapshot(spark, tmp_path, odd_dir):
    returns_df = Warehouse.from_folder(spark, odd_dir).stage_returns
    snapshot.write_snapshot({"old": spark.range(3)}, str(tmp_path))
    snapshot.write_snapshot({"returns": returns_df}, str(tmp_path))
    for file_format in snapshot.FILE_FORMATS:
        snapshot_df = snapshot.read_snapshot(
            spark, str(tmp_path), "returns", file_format
        )
        assert_same_rows(snapshot_df, returns_df)
    with pytest.raises(KeyError):
        snapshot.read_snapshot(spark, str(tmp_path), "old")


def test_late_returns_merge_is_idempotent_after_failure(
    spark, tmp_path, odd_dir, monkeypatch
):
    warehouse = Warehouse.from_folder(spark, odd_dir)
    store = MartStore(spark, str(tmp_path))
    returns_df = warehouse.stage_returns
    initial_returns_df = returns_df.filter("return_date < DATE'2025-01-01'")
    store.publish(warehouse.using(stage_returns=initial_returns_df), MERGED_TABLES)
    original_upsert = Table.upsert
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(
            Table, "upsert", lambda *args: raise_job_failure(original_upsert(*args))
        )
        merge_late_returns(store, returns_df)
    merge_late_returns(store, returns_df)
    assert merge_late_returns(store, returns_df).isEmpty()
    oracle = DuckDBOracle(odd_dir)
    for name in MERGED_TABLES:
        assert_same_rows(store.table(name).read(), oracle[name])
