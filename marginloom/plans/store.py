"""The persisted warehouse tables, their build order and their storage layout.

A manifest records the current version of each mart. A build or merge writes its tables first and
commits a new manifest last, so readers always see a consistent snapshot from one completed run.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marginloom.plans.parallel import map_in_parallel
from marginloom.plans.warehouse import Warehouse
from marginloom.policy import Policy
from marginloom.sources.inputs import InputFolder, SchemaError
from marginloom.sources.scratch import scratch_path
from marginloom.sources.tables import Table, editions, get_latest_version, new_edition
from marginloom.warehouse.dimensions import acquisitions
from marginloom.warehouse.orders import PURCHASE_KEY

log = logging.getLogger(__name__)

# Stored tables and their dependencies, in build order. A layer depends only on earlier layers.
LAYERS = (
    {
        "conform_orders": ("stage_orders",),
        "dim_date": (),
        "dim_geography": (),
        "dim_product": (),
        "fct_ad_spend": (),
    },
    {
        "fct_order_lines": (
            "stage_order_lines",
            "stage_returns",
            "conform_orders",
            "dim_geography",
            "dim_product",
        ),
        "dim_customer": ("stage_customers", "conform_orders", "dim_geography"),
        "dim_channel": ("conform_orders",),
    },
    {
        "fct_contribution_daily": ("fct_order_lines",),
        "fct_customer_cohorts": ("fct_order_lines", "dim_customer"),
        "monthly_sales": ("fct_order_lines",),
        "fct_returns": ("fct_order_lines",),
    },
    {
        "fct_channel_economics_monthly": (
            "fct_order_lines",
            "monthly_sales",
            "fct_ad_spend",
            "dim_customer",
            "dim_channel",
        ),
        "orphaned_returns": ("fct_order_lines",),
    },
    {
        "quarantine_returns": ("orphaned_returns",),
        "cleaning_summary": ("orphaned_returns",),
    },
)
STORED_TABLES = tuple(name for layer in LAYERS for name in layer)

# Summary tables that are read instead of their larger source table, if both were built together.
_SUMMARY_SOURCES = {
    "monthly_sales": "fct_order_lines",
    "dim_customer": "conform_orders",
}

# Upsert keys for incremental merges. The last three tables are used only by merges.
_KEYS = {
    "conform_orders": PURCHASE_KEY,
    "dim_geography": ("geography_key",),
    "dim_product": ("product_key",),
    "dim_customer": ("customer_key",),
    "fct_order_lines": ("order_line_key",),
    "fct_returns": ("return_id",),
    "orphaned_returns": ("return_id",),
    "quarantine_returns": ("return_id",),
    "delivered_lines": ("order_line_key",),
    "delivered_products": ("product_key",),
    "delivered_accounts": ("customer_key",),
}

# Large fact tables are partitioned by year on write, without a shuffle.
_YEAR_SOURCE_COLUMNS = {
    "fct_order_lines": "order_date",
    "fct_contribution_daily": "order_date",
    "fct_returns": "return_date",
}


@dataclass(frozen=True)
class MartStore:
    """A directory containing one table per persisted relation."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, target: str | None) -> MartStore:
        """Return the store at ``target``, defaulting to a new one in the shared scratch directory."""
        return cls(spark, target or scratch_path(spark, "marts"))

    def table(self, name: str) -> Table:
        """Return a table at its manifest version, or its latest version if not in the manifest."""
        return Revision(self).table(name)

    def exists(self) -> bool:
        return bool(Revision(self).editions)

    @contextmanager
    def revising(self) -> Iterator[Revision]:
        """Yield a revision whose writes are committed atomically if the block succeeds."""
        revision = Revision(self)
        yield revision
        revision.commit()

    def publish(
        self, warehouse: Warehouse, names: Iterable[str] = STORED_TABLES
    ) -> Warehouse:
        """Atomically overwrite the named tables and return a warehouse that reads them."""
        with self.revising() as revision:
            return revision.rebuild(warehouse, names)

    def open(
        self, policy: Policy | None = None, inputs: InputFolder | None = None
    ) -> StoredMarts:
        """Return a warehouse backed by the stored tables. Only staging views need ``inputs``."""
        return StoredMarts(Revision(self), policy, inputs)

    def register_views(self) -> None:
        """Register each stored table as a temporary view of the same name."""
        marts = self.open()
        for name in STORED_TABLES:
            marts[name].createOrReplaceTempView(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite report tables alongside the marts and return the persisted DataFrames."""
        return map_in_parallel(
            self.spark, lambda name: self.table(name).replace(tables[name]), tables
        )


class Revision:
    """A snapshot of the tables in the current manifest, plus writes made through this object."""

    def __init__(self, store: MartStore):
        self.spark, self._path = store.spark, store.path
        metadata = next(
            (
                version.notes
                for version in editions(self.spark, f"{self._path}/manifest")
            ),
            {},
        )
        self.number: int = metadata.get("number", 0) + 1
        self.editions: dict[str, str] = metadata.get("editions", {})
        self.deliveries: list[str] = metadata.get("deliveries", [])
        self.summaries: set[str] = set(metadata.get("summaries", []))
        self._rebuilt: set[str] = set()

    def table(self, name: str) -> Table:
        partitions = (
            {"year": f"year({_YEAR_SOURCE_COLUMNS[name]})"}
            if name in _YEAR_SOURCE_COLUMNS
            else {}
        )
        key = _KEYS.get(name, ())
        version = self.editions.get(name)
        return Table(self.spark, f"{self._path}/{name}", key, partitions, version)

    def read(self, name: str, **partitions: Collection[object]) -> DataFrame:
        if name not in self.editions:
            raise FileNotFoundError(f"no {name} has been published at {self._path}")
        return self.table(name).read(**partitions)

    def sales(self) -> DataFrame:
        """Read ``monthly_sales`` if it is up to date, otherwise ``fct_order_lines``."""
        has_summary = "monthly_sales" in self.summaries
        return self.read("monthly_sales" if has_summary else "fct_order_lines")

    def return_records(self) -> DataFrame:
        """Reconstruct the staged returns as the union of matched and orphaned returns."""
        orphans = self.read("orphaned_returns")
        return self.read("fct_returns").to(orphans.schema).unionByName(orphans)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        return self._written(name, self.table(name).replace(rows))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        if name not in self.editions:
            return self.replace(name, rows)
        return self._written(name, self.table(name).append(rows))

    def upsert(
        self, name: str, rows: DataFrame, removing: DataFrame | None = None
    ) -> DataFrame:
        return self._written(name, self.table(name).upsert(rows, removing))

    def prepare_reads(self, name: str) -> None:
        self.editions[name] = self.table(name).prepare_reads()

    def rebuild(
        self, warehouse: Warehouse, names: Iterable[str] = STORED_TABLES
    ) -> Warehouse:
        """Overwrite the named tables in dependency order and return a warehouse that reads them.

        Clears the list of merged batches, since the rebuilt tables no longer derive from them.
        """
        requested = set(names)
        if unknown := sorted(requested - set(STORED_TABLES)):
            raise ValueError(f"not stored tables: {', '.join(unknown)}")
        self.deliveries = []
        self._rebuilt |= requested
        for summary, source in _SUMMARY_SOURCES.items():
            if {summary, source} <= self._rebuilt:
                self.summaries.add(summary)
            elif {summary, source} & self._rebuilt:
                self.summaries.discard(summary)

        def write_table(name: str) -> DataFrame:
            return self.replace(name, warehouse.for_writing(name))

        for layer in LAYERS:
            stored = map_in_parallel(
                self.spark, write_table, [name for name in layer if name in requested]
            )
            warehouse = warehouse.using(**stored)
        return warehouse

    def commit(self) -> None:
        metadata = {
            "number": self.number,
            "editions": self.editions,
            "deliveries": self.deliveries,
        }
        metadata["summaries"] = sorted(self.summaries)
        with new_edition(self.spark, f"{self._path}/manifest", **metadata):
            log.debug("publishing revision %d of %s", self.number, self._path)

    def _written(self, name: str, rows: DataFrame) -> DataFrame:
        self.editions[name] = get_latest_version(
            self.spark, f"{self._path}/{name}"
        ).name
        return rows


class StoredMarts(Warehouse):
    """A warehouse backed by the tables committed by one build or merge."""

    def __init__(
        self, revision: Revision, policy: Policy | None, inputs: InputFolder | None
    ):
        stale = {"monthly_sales"} - revision.summaries
        stored = {
            name: revision.read(name) for name in STORED_TABLES if name not in stale
        }
        if "dim_customer" in revision.summaries:
            stored["acquisitions"] = acquisitions(stored["dim_customer"])
        if inputs is None:
            stored["stage_returns"] = revision.return_records()
        super().__init__(
            revision.spark, inputs or _StoredInputs(revision), policy, **stored
        )
        self._revision = revision

    def lines_of(self, *years: int) -> DataFrame:
        return self._revision.read("fct_order_lines", year=years)

    def materialized(self, **columns: Sequence[str]) -> Warehouse:
        to_materialize = {
            name: cols for name, cols in columns.items() if name not in STORED_TABLES
        }
        return super().materialized(**to_materialize) if to_materialize else self


@dataclass(frozen=True)
class _StoredInputs:
    """Read access to the input tables that the build copied into the store."""

    revision: Revision

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self.revision.editions:
            raise SchemaError(f"this needs {table}, which the stored marts do not hold")
        return self.revision.read(table)


def open_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """Open the marts stored at ``path``, falling back to a warehouse over its input tables."""
    store = MartStore(spark, path)
    return store.open() if store.exists() else Warehouse.from_folder(spark, path)
