"""Incremental updates to the stored cost history from supplier notices, including backdated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.costing.notices import IS_COMPLETE, NOTICE_RANK, get_latest_notices
from marginloom.functions.dates import OPEN_END_DATE
from marginloom.functions.money import money
from marginloom.operators.dedupe import dedupe_by_max
from marginloom.operators.joins import lookup, union_by_name
from marginloom.operators.versions import build_validity_periods
from marginloom.sources.scratch import materialize
from marginloom.sources.tables import Table


class CostHistory:
    """Contiguous SCD Type 2 cost history per SKU, stored under ``path`` with quarantined notices.

    Each period records its source notice. Merging keeps the highest-ranked notice per SKU and
    effective date, so it is idempotent and independent of how notices are batched or ordered.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.periods = Table(spark, f"{path}/cost_history", key=("sku", "valid_from"))
        self.set_aside = Table(spark, f"{path}/notices_set_aside", key=("notice_id",))

    def start(self, products: DataFrame) -> None:
        """Overwrite the history with the product dimension versions that have a ``valid_from``."""
        dated_versions = products.filter("valid_from IS NOT NULL")
        changes = dedupe_by_max(
            dated_versions, ("sku", "valid_from"), "product_key"
        ).selectExpr(
            "sku",
            "valid_from",
            "unit_cost",
            "bigint(NULL) AS notice_id",
            "timestamp(NULL) AS received_at",
            "TRUE AS in_catalog",
        )
        self.periods.replace(_to_validity_periods(changes))

    def merge(self, notices: DataFrame) -> None:
        """Upsert a batch of notices, writing only the periods of the affected SKUs."""
        history = self.periods.read()
        known_skus = history.filter("is_current").selectExpr("sku", "TRUE AS known")
        classified_notices = materialize(
            lookup(notices.distinct(), known_skus, "sku").selectExpr(
                *notices.columns,
                f"""CASE WHEN NOT {IS_COMPLETE} THEN 'incomplete'
                         WHEN known IS NULL THEN 'unknown_sku' END AS reason""",
            )
        )
        self.set_aside.upsert(classified_notices.filter("reason IS NOT NULL"))
        valid_notices = classified_notices.filter("reason IS NULL")
        affected_periods = history.join(
            valid_notices.select("sku").distinct(), "sku", "left_semi"
        ).selectExpr(
            "* EXCEPT (valid_to, is_current, origin)",
            "origin != 'inserted' AS in_catalog",
        )
        changes = dedupe_by_max(
            union_by_name([affected_periods, get_latest_notices(valid_notices)]),
            ("sku", "valid_from"),
            NOTICE_RANK,
            in_catalog="bool_or(in_catalog)",
        )
        self.periods.upsert(_to_validity_periods(changes))

    def read(self) -> DataFrame:
        """Return the cost periods, each with its ``origin``: kept, updated or inserted."""
        return self.periods.read().drop("received_at")


def _to_validity_periods(changes: DataFrame) -> DataFrame:
    return build_validity_periods(changes, "sku").selectExpr(
        "sku",
        "valid_from",
        f"coalesce(valid_to, {OPEN_END_DATE}) AS valid_to",
        f"{money('unit_cost')} AS unit_cost",
        "is_current",
        """CASE WHEN notice_id IS NULL THEN 'kept' WHEN in_catalog THEN 'updated'
                ELSE 'inserted' END AS origin""",
        "notice_id",
        "received_at",
    )
