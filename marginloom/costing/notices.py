"""Supplier notices of new unit costs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.operators.dedupe import dedupe_by_max
from marginloom.operators.versions import build_validity_periods

IS_COMPLETE = (
    "(sku IS NOT NULL AND effective_date IS NOT NULL AND unit_cost IS NOT NULL)"
)

# Deduplication order: keep the highest-ranked notice per SKU and effective date.
NOTICE_RANK = "struct(received_at, notice_id)"


def get_latest_notices(notices: DataFrame) -> DataFrame:
    """Return the latest complete notice for each SKU and ``valid_from`` date."""
    changes = notices.filter(IS_COMPLETE).selectExpr(
        "sku", "effective_date AS valid_from", "unit_cost", "notice_id", "received_at"
    )
    return dedupe_by_max(changes, ("sku", "valid_from"), NOTICE_RANK)


def derive_cost_versions(notices: DataFrame) -> DataFrame:
    """Build a contiguous SCD Type 2 cost history per SKU using only the notices."""
    return build_validity_periods(get_latest_notices(notices), "sku").selectExpr(
        "concat(sku, '-V', version_no) AS product_key",
        "sku",
        "version_no",
        "notice_id",
        "unit_cost",
        "valid_from",
        "valid_to",
        "is_current",
    )
