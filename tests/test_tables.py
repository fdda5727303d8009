"""Tests for table storage and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from marginloom.sources.files import Files
from marginloom.sources.scratch import (
    materialize,
    materialized_briefly,
    release_scratch,
)
from marginloom.sources.tables import Table, create_local_dataframe


def rows(spark, *pairs):
    return create_local_dataframe(spark, pairs, "key string, value int")


def test_replace_publishes_new_snapshot(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by={"parity": "value % 2"})
    assert not table.exists()
    previous_df = table.replace(rows(spark, ("a", 1), ("b", 2)))
    table.replace(rows(spark, ("c", 3)))
    assert table.read().collect() == [("c", 3)]
    assert previous_df.count() == 2


def test_empty_table_preserves_columns(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by={"parity": "value % 2"})
    table.replace(rows(spark))
    assert (table.read().columns, table.read().count()) == (["key", "value"], 0)


def test_failed_write_preserves_previous_snapshot_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, ("a", 1)))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), 'x') AS key")
        )
    assert table.read().collect() == [("a", 1)]
    table.replace(rows(spark, ("b", 2)))
    assert table.read().collect() == [("b", 2)]


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["key"])
    table.upsert(rows(spark, ("a", 1), ("b", 1), (None, 1)))
    table.upsert(rows(spark, ("b", 9), (None, 2), ("c", 2)))
    for _ in range(2):
        table.upsert(rows(spark, ("b", 3)))
    assert sorted(table.read().collect(), key=str) == [
        ("a", 1),
        ("b", 3),
        ("c", 2),
        (None, 2),
    ]


def test_repeated_upserts_trigger_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["key"])
    for i in range(19):
        table.upsert(rows(spark, (f"k{i % 3}", i)))
    assert dict(table.read().collect()) == {"k0": 18, "k1": 16, "k2": 17}
    assert len(table.folders()) == 3


def test_small_upserts_and_deletes_are_compacted_without_rewriting_base_files(
    spark, tmp_path
):
    table = Table(
        spark, str(tmp_path), key=["key"], partition_by={"parity": "value % 2"}
    )
    table.replace(
        spark.range(50_000).selectExpr("string(id) AS key", "int(id) AS value")
    )
    (base_dir,) = table.folders()
    for i in range(17):
        table.upsert(rows(spark, ("0", i + 1)), removing=rows(spark, (str(i), None)))
    assert table.folders()[2:] == [base_dir]
    assert table.read().count() == 50_000 - 16
    assert table.read(parity=[1]).filter("int(key) < 17").collect() == [("0", 17)]
    assert table.read(parity=[0]).filter("int(key) < 17").collect() == []


def test_append_allows_duplicates(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for _ in range(3):
        table.append(rows(spark, ("a", 1)))
    assert table.read().collect() == [("a", 1)] * 3


def test_reading_missing_table_or_upserting_without_key_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "absent")).read()
    with pytest.raises(ValueError, match="no key"):
        Table(spark, str(tmp_path)).upsert(rows(spark))


def test_scratch_files_remain_in_checkpoint_dir_until_released(spark):
    (file_path,) = materialize(rows(spark, ("a", 1))).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(checkpoint_dir).name in file_path
    release_scratch()
    assert not Files(spark).exists(file_path)


def test_scratch_files_are_deleted_on_context_exit(spark):
    with materialized_briefly(spark, rows(spark, ("a", 1))) as materialized_df:
        (file_path,) = materialized_df.inputFiles()
        assert materialized_df.collect() == [("a", 1)]
    assert not Files(spark).exists(file_path)


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    spark_context.setCheckpointDir = pytest.fail
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize(SimpleNamespace(sparkSession=cluster_session))
