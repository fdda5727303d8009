"""Persist intermediate results so they survive executor loss.

Results are written to the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from marginloom.sources.files import Files
from marginloom.sources.tables import COMPRESSION, write_parquet

_MATERIALIZED_LABEL = "rows"


class _ScratchFolder:
    """A uniquely named scratch directory. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = f"{get_shared_folder(spark)}/marginloom-{label}-{uuid.uuid4().hex}"
        self.label = label
        self._spark = spark

    def remove(self) -> None:
        fs, hadoop_path = Files(self._spark).locate(self.path)
        fs.delete(hadoop_path, True)


_scratch_folders: list[_ScratchFolder] = []


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory and register it for cleanup."""
    folder = _ScratchFolder(spark, label)
    _scratch_folders.append(folder)
    return folder.path


def release_scratch() -> None:
    """Delete the scratch directories created by this process. Call only when none are in use."""
    while _scratch_folders:
        _scratch_folders.pop().remove()


@atexit.register
def _release_materialized() -> None:
    """Delete materialized data at process exit. Best effort, as the JVM may already have stopped."""
    with suppress(Py4JError, ConnectionError):
        for folder in _scratch_folders:
            if folder.label == _MATERIALIZED_LABEL:
                folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a large DataFrame to Parquet and read it back to avoid recomputation.

    Downstream queries benefit from column pruning, predicate pushdown and accurate size statistics.
    """
    return write_parquet(rows, scratch_path(rows.sparkSession, _MATERIALIZED_LABEL))


@contextmanager
def materialized_briefly(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows``, read them back in ``spark`` and delete the files when the block exits."""
    folder = _ScratchFolder(spark, _MATERIALIZED_LABEL)
    try:
        rows.write.parquet(folder.path, compression=COMPRESSION)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()


class MaterializationScope:
    """Tracks materialized DataFrames so their files can be deleted together before process exit."""

    def __init__(self) -> None:
        self._folders: list[_ScratchFolder] = []

    def materialize(self, rows: DataFrame) -> DataFrame:
        folder = _ScratchFolder(rows.sparkSession, _MATERIALIZED_LABEL)
        _scratch_folders.append(folder)
        self._folders.append(folder)
        return write_parquet(rows, folder.path)

    def release(self) -> None:
        while self._folders:
            self._folders.pop().remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregate for reuse. Faster than writing Parquet for small results."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or checkpoint_dir
        or _local_folder(sc.master)
    )
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _local_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="marginloom-")
