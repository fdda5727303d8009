"""Versioned Parquet tables with atomic commits.

Each write goes to a new numbered version directory and is visible only once its commit marker
exists. An interrupted job therefore leaves the previous version current, and a rerun writes another.
Nothing is deleted, so a long-running query can finish on the version that it started with.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType

from marginloom.functions.expressions import is_in
from marginloom.operators.joins import (
    BLOOM_FILTER_ID,
    filter_by_keys,
    find_bloom_false_positives,
    not_among,
    union_by_name,
)
from marginloom.sources.files import Files

COMPRESSION = "zstd"

_COMMIT_MARKER = "_published.json"
# Limits the read amplification caused by upserts.
_MAX_CHANGE_SETS = 16
# Change sets up to this size hold few enough keys for Spark to broadcast them.
_SMALL_CHANGE_BYTES = 256 * 1024
_TOMBSTONE_COLUMN = "is_removed"


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new directory and return a DataFrame that reads them back."""
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with a size known to the query planner."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@dataclass(frozen=True)
class TableVersion:
    """A committed version: its directory and commit metadata."""

    path: str
    notes: dict

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def editions(spark: SparkSession, path: str) -> Iterator[TableVersion]:
    """Yield the committed versions under ``path``, newest first."""
    files = Files(spark)
    for name in reversed(files.names(path)):
        marker_path = f"{path}/{name}/{_COMMIT_MARKER}"
        if files.exists(marker_path):
            yield TableVersion(
                f"{path}/{name}", json.loads(files.read_text(marker_path))
            )


def get_latest_version(spark: SparkSession, path: str) -> TableVersion:
    """Return the latest committed version under ``path``."""
    for version in editions(spark, path):
        return version
    raise FileNotFoundError(f"nothing has been published at {path}")


@contextmanager
def new_edition(spark: SparkSession, path: str, **notes: object) -> Iterator[str]:
    """Yield the path of a new version, and commit it if the block exits without an error."""
    files = Files(spark)
    existing_versions = [int(name) for name in files.names(path) if name.isdecimal()]
    version_path = f"{path}/{max(existing_versions, default=0) + 1:010d}"
    yield version_path
    files.write_text(f"{version_path}/{_COMMIT_MARKER}", json.dumps(notes))


def _has_large_changes(layers: Mapping[str, int]) -> bool:
    *change_set_sizes, _ = layers.values()
    return sum(change_set_sizes) > _SMALL_CHANGE_BYTES


@dataclass(frozen=True)
class Table:
    """A merge-on-read table: a base snapshot and the change sets written since.

    ``key`` identifies a row for ``upsert`` and is compared with null-safe equality.
    ``partition_by`` maps partition column names to the SQL expressions that compute them.
    ``edition`` is the version to read and to apply changes to, by default the latest.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Mapping[str, str] = field(default_factory=dict)
    edition: str | None = None

    def exists(self) -> bool:
        return any(editions(self.spark, self.path))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        return self._present(self._write(self._with_partitions(rows), over={}))

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table without a key, and return them as stored."""
        return self._change(self._with_partitions(rows))

    def upsert(self, rows: DataFrame, removing: DataFrame | None = None) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return them as stored.

        Keys in ``removing`` are deleted unless they also appear in ``rows``. Only the changes are
        written, and the operation is idempotent.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        changes = self._with_partitions(rows)
        if removing is not None and self.exists():
            tombstones = removing.selectExpr(
                *self.key, f"TRUE AS {_TOMBSTONE_COLUMN}"
            ).distinct()
            changes = union_by_name([changes, tombstones])
        return self._change(changes)

    def prepare_reads(self) -> str:
        """Precompute Bloom filter false positives so reads take one scan, until the next write.

        Large change sets are merged using a Bloom filter, which needs a second scan to recover the
        few unchanged rows that match it. This stores those rows in a version that changes no data.
        Returns the name of the version to read.
        """
        schema, layers, false_positives_version = self._state()
        if false_positives_version or not self.key or not _has_large_changes(layers):
            return self._edition_name()
        *change_sets, base_version = layers
        changed_keys = self._scan_changes(schema, change_sets).select(*self.key)
        metadata = {
            "schema": schema.jsonValue(),
            "layers": layers,
            "sieve": BLOOM_FILTER_ID,
        }
        with new_edition(self.spark, self.path, **metadata) as version_path:
            write_parquet(
                find_bloom_false_positives(
                    self._scan(schema, base_version), changed_keys
                ),
                version_path,
            )
        return version_path.rpartition("/")[2]

    def read(self, **partitions: Collection[object]) -> DataFrame:
        """Read the current rows, pruning partitions to any values given in ``partitions``."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        rows = self._overlay(*self._state())
        for name, values in partitions.items():
            rows = rows.where(is_in(name, values))
        return rows.drop(*self.partition_by)

    def folders(self) -> list[str]:
        """Return the version directories in use, newest first. Older ones may be expired."""
        versions = [self._edition_name(), *self._state()[1]] if self.exists() else []
        return [f"{self.path}/{version}" for version in dict.fromkeys(versions)]

    def _edition_name(self) -> str:
        return self.edition or get_latest_version(self.spark, self.path).name

    def _state(self) -> tuple[StructType, dict[str, int], str | None]:
        """Return the schema, bytes per layer (newest first) and any Bloom false-positive version."""
        version = self._edition_name()
        metadata = json.loads(
            Files(self.spark).read_text(f"{self.path}/{version}/{_COMMIT_MARKER}")
        )
        schema = StructType.fromJson(metadata.get("schema", {"fields": []}))
        return (
            schema,
            metadata.get("layers", {}),
            version if metadata.get("sieve") == BLOOM_FILTER_ID else None,
        )

    def _change(self, changes: DataFrame) -> DataFrame:
        if not self.exists():
            return self._present(self._write(changes, over={}))
        schema, layers, _ = self._state()
        casts = {
            column.name: col(column.name).cast(column.dataType) for column in schema
        }
        stored = self._write(changes.withColumns(casts), over=layers, schema=schema)
        if len(layers) >= _MAX_CHANGE_SETS:
            replace(self, edition=None)._fold()
        return self._present(stored.where(f"{_TOMBSTONE_COLUMN} IS NULL"))

    def _fold(self) -> None:
        """Compact the newest layers, stopping at one that is over twice their combined size.

        Small change sets are therefore merged first, and the base snapshot is rewritten only once
        they have grown to half its size.
        """
        schema, layers, _ = self._state()
        versions, sizes, merge_count = list(layers), list(layers.values()), 2
        while merge_count < len(versions) and sizes[merge_count] <= 2 * sum(
            sizes[:merge_count]
        ):
            merge_count += 1
        if older_layers := {
            version: layers[version] for version in versions[merge_count:]
        }:
            self._write(
                self._net_changes(schema, versions[:merge_count]), older_layers, schema
            )
        else:
            self._write(self._overlay(schema, layers), over={})

    def _overlay(
        self,
        schema: StructType,
        layers: dict[str, int],
        false_positives_version: str | None = None,
    ) -> DataFrame:
        *change_sets, base_version = layers
        rows = self._scan(schema, base_version)
        if not change_sets:
            return rows
        if self.key:
            changed_keys = self._scan_changes(schema, change_sets).select(*self.key)
            if _has_large_changes(layers):
                rows = not_among(
                    rows,
                    changed_keys,
                    (
                        self._scan(schema, false_positives_version)
                        if false_positives_version
                        else None
                    ),
                )
            else:
                rows = filter_by_keys(rows, changed_keys, "left_anti")
        new_rows = self._net_changes(schema, change_sets).where(
            f"{_TOMBSTONE_COLUMN} IS NULL"
        )
        return rows.unionByName(new_rows.drop(_TOMBSTONE_COLUMN))

    def _net_changes(self, schema: StructType, versions: list[str]) -> DataFrame:
        changes = self._scan_changes(schema, versions)
        if len(versions) == 1 or not self.key:
            return changes
        # Version numbers are zero-padded. Within a version, a row takes priority over its tombstone.
        newest_first = Window.partitionBy(*self.key).orderBy(
            desc("edition_name"), _TOMBSTONE_COLUMN
        )
        return (
            changes.selectExpr(
                "*", "split_part(_metadata.file_path, '/', -2) AS edition_name"
            )
            .withColumn("recency", row_number().over(newest_first))
            .where("recency = 1")
            .drop("edition_name", "recency")
        )

    def _scan(self, schema: StructType, version: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{version}")

    def _scan_changes(self, schema: StructType, versions: list[str]) -> DataFrame:
        change_schema = StructType(
            [*schema, StructField(_TOMBSTONE_COLUMN, BooleanType())]
        )
        return self.spark.read.schema(change_schema).parquet(
            *(f"{self.path}/{version}" for version in versions)
        )

    def _write(
        self, rows: DataFrame, over: dict[str, int], schema: StructType | None = None
    ) -> DataFrame:
        """Commit ``rows`` as a change set on the ``over`` layers, or as a base snapshot if none."""
        schema, layers = schema or rows.schema, {}
        with new_edition(
            self.spark, self.path, schema=schema.jsonValue(), layers=layers
        ) as version_path:
            partition_columns = [] if over else list(self.partition_by)
            rows.write.parquet(
                version_path, partitionBy=partition_columns, compression=COMPRESSION
            )
            version = version_path.rpartition("/")[2]
            layers |= {version: Files(self.spark).size(version_path), **over}
        return (
            self._scan_changes(schema, [version])
            if over
            else self._overlay(schema, layers)
        )

    def _with_partitions(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: expr(sql) for name, sql in self.partition_by.items()}
        )

    def _present(self, rows: DataFrame) -> DataFrame:
        return rows.drop(_TOMBSTONE_COLUMN, *self.partition_by)
