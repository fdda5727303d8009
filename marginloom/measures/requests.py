"""Ad hoc measure evaluation with a caller-specified grain and filters."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from marginloom.functions.expressions import named_columns
from marginloom.functions.money import money, total
from marginloom.measures.margins import MARGIN_RATIOS, MARGIN_SUMS
from marginloom.measures.marketing import POST_SPEND_MEASURES, SPEND_SUMS
from marginloom.measures.slicing import (
    SPEND_ATTRIBUTES,
    Filters,
    slice_lines,
    slice_refunds,
    slice_spend,
)
from marginloom.operators.grains import build_grains
from marginloom.operators.joins import merge_aggregates
from marginloom.plans.warehouse import Warehouse
from marginloom.sources.inputs import SchemaError
from marginloom.warehouse.lines import FULFILLMENT

_DISTINCT_COUNTS = {
    "orders": "count(DISTINCT order_id)",
    "customers": "count(DISTINCT customer_key)",
    "new_customers": "count(DISTINCT IF(is_first_order, customer_key, NULL))",
}
_CASH_SUMS = {"cash_refunds": total("refund_amount"), "cash_return_records": "count(*)"}
_DERIVED = {
    "fulfillment_cost": money(FULFILLMENT),
    **MARGIN_RATIOS,
    **POST_SPEND_MEASURES,
}

MEASURES = (*MARGIN_SUMS, *_DISTINCT_COUNTS, *_CASH_SUMS, *SPEND_SUMS, *_DERIVED)


def evaluate_measures(
    marts: Warehouse,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters | None = None,
) -> DataFrame:
    """Return one row per group that has order lines, or refunds or spend used by ``measures``.

    Null keys form their own group, and empty sums are 0. Cash refunds are attributed to their
    payment date. Spend-based measures are null if the grain or a filter uses attributes other than
    time and channel. Raises ``SchemaError`` for unknown measures or attributes.
    """
    if unknown := [name for name in measures if name not in MEASURES]:
        raise SchemaError(f"unknown measures: {', '.join(unknown)}")
    formulas = {name: _DERIVED.get(name, name) for name in measures}
    referenced_names = set(re.findall(r"\w+", " ".join(formulas.values())))
    grains, filters = build_grains(by), filters or {}

    def select_required(aggregates: Mapping[str, str]) -> dict[str, str]:
        return {
            name: sql for name, sql in aggregates.items() if name in referenced_names
        }

    lines = slice_lines(marts, grains, filters)
    agg_specs = [(lines, {"line_count": "count(*)", **select_required(MARGIN_SUMS)})]
    agg_specs += [
        (lines, {name: sql}) for name, sql in select_required(_DISTINCT_COUNTS).items()
    ]
    if select_required(_CASH_SUMS):
        agg_specs.append((slice_refunds(marts, grains, filters), _CASH_SUMS))
    if select_required(SPEND_SUMS) and {*by, *filters} <= set(SPEND_ATTRIBUTES):
        agg_specs.append((slice_spend(marts, grains, filters), SPEND_SUMS))
    sums = dict.fromkeys(SPEND_SUMS, money("NULL"))
    sums |= {
        name: f"coalesce({name}, 0)"
        for _, aggregates in agg_specs
        for name in aggregates
    }
    grouped = (
        df.groupBy(*by).agg(*named_columns(**aggregates))
        for df, aggregates in agg_specs
    )
    return (
        merge_aggregates(*grouped, on=by)
        .select(*by, *named_columns(**sums))
        .select(*by, *named_columns(**formulas))
    )
