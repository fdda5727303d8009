"""The star schema, defined as a lazy query plan over the input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marginloom.operators.dedupe import is_primary_key, find_key_violations
from marginloom.operators.versions import VersionIndex
from marginloom.plans.parallel import map_in_parallel
from marginloom.policy import Policy
from marginloom.session import get_policy
from marginloom.sources.inputs import InputFolder
from marginloom.sources.scratch import materialize
from marginloom.warehouse import cleaning, dimensions, lines, orders, returns, rollups
from marginloom.warehouse.staging import stage

ALL_COLUMNS = ("*",)

# The conformed order columns required by the marts and their tests.
HEADER_COLUMNS = (
    "order_id",
    "customer_key",
    "order_date",
    "state_code",
    "acquisition_channel",
    "sales_channel",
    "shipping_zone",
    "order_gross_revenue",
    "order_net_revenue",
    "was_duplicated",
)

# The order line columns required by the monthly and cohort facts and their downstream analyses.
CHANNEL_COLUMNS = (
    "order_id",
    "order_date",
    "customer_key",
    "acquisition_channel_key",
    "discounted_revenue",
    "net_revenue",
    "cm1",
    "cm2",
)

# The relations that join each line to its order header and cost version.
_JOINED_LINE_RELATIONS = ("enrich_order_lines", "fct_order_lines")

# Derived relations that save an upstream scan. Overriding an upstream relation invalidates them.
_UPSTREAM_RELATIONS = {
    "monthly_sales": ("fct_order_lines",),
    "acquisitions": ("conform_orders", "first_orders"),
    "line_key_faults": ("stage_order_lines",),
}


class Warehouse:
    """All staging, cleaned and mart relations, exposed as DataFrame attributes.

    Accessing an attribute triggers no job, and Spark prunes unused columns from the plan. A
    relation that is read several times should be computed once with ``materialized``, or replaced
    by its stored copy with ``using``.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: InputFolder | Mapping[str, DataFrame],
        policy: Policy | None = None,
        **overrides: DataFrame,
    ):
        self.spark = spark
        self.inputs = inputs
        self.policy = policy or get_policy(spark)
        self._given = overrides
        for name, df in overrides.items():
            if not isinstance(getattr(Warehouse, name, None), cached_property):
                raise ValueError(f"the warehouse has no relation named {name}")
            setattr(self, name, df)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, policy: Policy | None = None
    ) -> Warehouse:
        """Create a warehouse over a directory of Parquet input tables."""
        return cls(spark, InputFolder(spark, path), policy)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def using(self, **overrides: DataFrame) -> Warehouse:
        """Return a warehouse that overrides the named relations and derives the rest from them."""
        retained = {
            name: df
            for name, df in self._given.items()
            if overrides.keys().isdisjoint(_UPSTREAM_RELATIONS.get(name, ()))
        }
        return Warehouse(self.spark, self.inputs, self.policy, **retained | overrides)

    def for_writing(self, name: str) -> DataFrame:
        """Return the named relation with a plan optimized for reading most of its columns.

        Lines are cheaper to join by ``order_line_key``, so that plan is used after checking that
        the column is a valid primary key.
        """
        if name == "conform_orders" and name not in self._given:
            return orders.conform_orders(
                self.stage_orders, self.stage_geography, sifted=True
            )
        needs_join = name in _JOINED_LINE_RELATIONS and self._given.keys().isdisjoint(
            {name, "flagged_lines"}
        )
        key_violations = self._given.get("line_key_faults")
        if needs_join and is_primary_key(
            self.stage_order_lines, "order_line_key", key_violations
        ):
            return self.using(flagged_lines=self._enriched(keyed=True))[name]
        return self[name]

    def materialized(self, **columns: Sequence[str]) -> Warehouse:
        """Materialize the selected columns of each named relation and return a warehouse using them."""

        def materialize_relation(name: str) -> DataFrame:
            return materialize(self.for_writing(name).selectExpr(*columns[name]))

        return self.using(**map_in_parallel(self.spark, materialize_relation, columns))

    def with_headers(self) -> Warehouse:
        """Materialize the deduplicated order headers."""
        return self.materialized(conform_orders=HEADER_COLUMNS)

    def with_cleaned_inputs(self) -> Warehouse:
        """Materialize the deduplicated order headers and the product dimension in parallel."""
        return self.materialized(conform_orders=HEADER_COLUMNS, dim_product=ALL_COLUMNS)

    def with_line_fact(self, *columns: str) -> Warehouse:
        """Materialize the cleaned inputs, then ``columns`` of the line fact (all by default)."""
        return self.with_cleaned_inputs().materialized(
            fct_order_lines=columns or ALL_COLUMNS
        )

    def lines_of(self, *years: int) -> DataFrame:
        """Return the line fact rows for ``years``. Rows from other years may also be included."""
        return self.fct_order_lines

    @cached_property
    def stage_orders(self) -> DataFrame:
        return self._staged("raw_orders")

    @cached_property
    def stage_order_lines(self) -> DataFrame:
        return self._staged("raw_order_lines")

    @cached_property
    def stage_returns(self) -> DataFrame:
        return self._staged("raw_returns")

    @cached_property
    def stage_products(self) -> DataFrame:
        return self._staged("raw_products")

    @cached_property
    def stage_customers(self) -> DataFrame:
        return self._staged("raw_customers")

    @cached_property
    def stage_ad_spend(self) -> DataFrame:
        return self._staged("raw_ad_spend")

    @cached_property
    def stage_geography(self) -> DataFrame:
        return self._staged("raw_geography")

    @cached_property
    def line_key_faults(self) -> DataFrame:
        return find_key_violations(self.stage_order_lines, "order_line_key")

    @cached_property
    def conform_orders(self) -> DataFrame:
        return orders.conform_orders(self.stage_orders, self.stage_geography)

    @cached_property
    def first_orders(self) -> DataFrame:
        return orders.first_orders(self.conform_orders)

    @cached_property
    def acquisitions(self) -> DataFrame:
        return self.first_orders.select(
            "customer_key", "first_order_date", "cohort_month", "acquisition_channel"
        )

    @cached_property
    def flagged_orders(self) -> DataFrame:
        return orders.flag_first_orders(self.conform_orders, self.first_orders)

    @property
    def cost_index(self) -> VersionIndex:
        return VersionIndex.build(
            self.dim_product, "sku", "product_key", self.policy.periods.years
        )

    @cached_property
    def flagged_lines(self) -> DataFrame:
        return self._enriched(keyed=False)

    @cached_property
    def enrich_order_lines(self) -> DataFrame:
        return self.flagged_lines.drop("is_first_order")

    @cached_property
    def orphaned_returns(self) -> DataFrame:
        if "fct_returns" not in self._given:
            return returns.orphaned_returns(self.stage_returns, self.returned_lines)
        # fct_returns has the key of every returned line and is much smaller than the line fact.
        matched_keys = self.fct_returns.select("order_line_key").distinct()
        return returns.orphaned_returns(self.stage_returns, matched_keys)

    @cached_property
    def quarantine_returns(self) -> DataFrame:
        return returns.quarantine_returns(self.orphaned_returns)

    @cached_property
    def cleaning_summary(self) -> DataFrame:
        return cleaning.cleaning_summary(
            self.stage_orders, self.conform_orders, self.orphaned_returns
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.policy.periods)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.stage_products)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(
            self.first_orders, self.stage_customers, self.policy.periods
        )

    @cached_property
    def dim_geography(self) -> DataFrame:
        return dimensions.dim_geography(self.stage_geography)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return dimensions.dim_channel(self.conform_orders, self.policy.channels)

    @cached_property
    def fct_order_lines(self) -> DataFrame:
        returns_by_line = returns.aggregate_returns_by_line(self.stage_returns)
        return lines.fct_order_lines(self.flagged_lines, returns_by_line)

    @property
    def returned_lines(self) -> DataFrame:
        """The line fact rows that have a return. Other rows may also be included."""
        fact = self.fct_order_lines
        can_filter = "fct_order_lines" in self._given and "has_return" in fact.columns
        return fact.filter("has_return") if can_filter else fact

    @cached_property
    def fct_returns(self) -> DataFrame:
        return returns.fct_returns(self.stage_returns, self.returned_lines)

    @cached_property
    def fct_ad_spend(self) -> DataFrame:
        return rollups.fct_ad_spend(self.stage_ad_spend)

    @cached_property
    def fct_contribution_daily(self) -> DataFrame:
        return rollups.fct_contribution_daily(self.fct_order_lines)

    @cached_property
    def monthly_sales(self) -> DataFrame:
        return rollups.monthly_sales(self.fct_order_lines)

    @property
    def sales(self) -> DataFrame:
        """The precomputed ``monthly_sales`` if available, otherwise ``fct_order_lines``."""
        return (
            self.monthly_sales
            if "monthly_sales" in self._given
            else self.fct_order_lines
        )

    @cached_property
    def fct_channel_economics_monthly(self) -> DataFrame:
        return rollups.fct_channel_economics_monthly(
            self.fct_order_lines,
            self.fct_ad_spend,
            self.dim_customer,
            self.dim_channel,
            self.sales,
        )

    @cached_property
    def fct_customer_cohorts(self) -> DataFrame:
        return rollups.fct_customer_cohorts(
            self.fct_order_lines, self.dim_customer, self.policy.periods
        )

    def _enriched(self, keyed: bool) -> DataFrame:
        # Both sides grow with order volume, so hint a sort-merge join to avoid an auto-broadcast.
        headers = self.flagged_orders.hint("merge")
        return lines.enrich_order_lines(
            self.stage_order_lines,
            headers,
            self.cost_index,
            self.policy.price_repair,
            keyed,
        )

    def _staged(self, table_name: str) -> DataFrame:
        return stage(self.inputs[table_name], table_name)
