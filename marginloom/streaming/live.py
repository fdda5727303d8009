"""Streaming file ingestion and micro-batch upserts into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marginloom.session import with_default_conf
from marginloom.sources.inputs import get_schema_ddl
from marginloom.sources.tables import Table
from marginloom.warehouse.staging import stage

# State grows with the number of distinct keys, so store it on disk rather than on executor heaps.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_export_stream(
    spark: SparkSession,
    input_path: str,
    export_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an export's Parquet files recursively from ``input_path`` as a typed stream."""
    reader = spark.readStream.schema(get_schema_ddl(export_name)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return stage(reader.parquet(input_path), export_name)


class LiveTable:
    """A table under ``path`` into which each micro-batch of ``changes`` is upserted.

    ``changes`` is an aggregation in update mode: it emits the full current row for each key that a
    batch updated. A batch replayed after a restart emits the same rows, so it adds no duplicates.
    """

    def __init__(self, changes: DataFrame, path: str, key: Sequence[str]):
        self.changes = changes
        self.path = path
        self.table = Table(changes.sparkSession, f"{path}/table", key)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as ``"5 minutes"``, or ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with with_default_conf(self.table.spark, _ROCKSDB_STATE_CONF):
            return (
                self.changes.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.path}/checkpoint")
                .foreachBatch(self.store)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process every file that has arrived since the last run, then stop."""
        self.start().awaitTermination()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent."""
        self.table.upsert(batch_df)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.table.read()
