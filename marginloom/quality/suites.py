"""Data quality tests run on every build: 29 on the typed sources, 41 on the marts and 6 invariants."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from marginloom.functions.expressions import literal, named_columns
from marginloom.operators.joins import merge_aggregates, lookup, union_by_name
from marginloom.plans.parallel import map_in_parallel
from marginloom.plans.store import MartStore
from marginloom.plans.warehouse import Warehouse
from marginloom.policy import Policy
from marginloom.quality import invariants, rules
from marginloom.quality.outcome import Outcome
from marginloom.sources.scratch import materialize
from marginloom.warehouse.dimensions import SHIPPING_ZONES

# Accepted values for categorical columns from the source systems.
RETURN_REASONS = (
    "size_too_small",
    "size_too_large",
    "quality",
    "not_as_described",
    "changed_mind",
    "damaged_in_transit",
)
CENSUS_REGIONS = ("Northeast", "Midwest", "South", "West")
CATEGORIES = ("Outerwear", "Tops", "Bottoms", "Footwear", "Accessories", "Bags")

# Columns that identify a failing row. Pruning the other columns keeps the tests cheap.
_ROW_ID_COLUMNS = {
    "stage_orders": ("order_id",),
    "stage_order_lines": ("order_line_key",),
    "stage_returns": ("return_id",),
    "stage_customers": ("customer_key",),
    "dim_date": ("date_key",),
    "dim_product": ("product_key",),
    "dim_customer": ("customer_key",),
    "dim_geography": ("state_name",),
    "dim_channel": ("channel_name",),
    "fct_order_lines": ("order_line_key",),
    "fct_returns": ("return_id",),
    "fct_ad_spend": ("spend_date", "channel_key", "campaign_id"),
    "fct_channel_economics_monthly": ("month_start", "acquisition_channel_key"),
    "fct_customer_cohorts": (
        "cohort_month",
        "acquisition_channel_key",
        "months_since_first",
    ),
}
_SMALL_DIMENSIONS = ("dim_date", "dim_geography", "dim_channel")
_TEST_KEY = ("suite", "model", "column_name", "test_name")


@dataclass(frozen=True)
class Check:
    """A data quality check on one model. ``find`` returns the failing rows.

    A check that covers several ``columns`` in one scan counts as one test per column.

    A row-level check may define ``screen``, a prefilter that flags candidate failures in the
    ``suspect`` column. A model's prefilters share one scan, and their checks then run only on the
    flagged rows. ``needs`` lists the columns the check requires from those rows (default: all).
    ``screen_on`` names the model to prefilter, if different from ``model``.
    """

    model: str
    test_name: str
    find: Callable[[Warehouse], DataFrame]
    columns: tuple[str | None, ...] = (None,)
    also_reads: tuple[str, ...] = ()
    severity: str = "fail"
    screen: Callable[[DataFrame, Warehouse], DataFrame] | None = None
    needs: tuple[str, ...] = ()
    screen_on: str | None = None

    @property
    def runs_with(self) -> str:
        return self.screen_on or self.model

    @property
    def reads(self) -> set[str]:
        return {self.model, *self.also_reads}

    @property
    def suite(self) -> str:
        return next(
            (name for name, checks in SUITES.items() if self in checks), "custom"
        )


def not_null(model: str, *columns: str) -> Check:
    """Build a check that reports one failure per null value in ``columns``."""

    def find_failures(warehouse: Warehouse) -> DataFrame:
        return rules.find_null_values(warehouse[model], columns).select(
            *_ROW_ID_COLUMNS[model], "column_name"
        )

    prefilter = _make_prefilter(lambda _: rules.any_null(columns))
    return Check(
        model, "not_null", find_failures, columns, screen=prefilter, needs=columns
    )


def unique(model: str, column: str) -> Check:
    """Build a check that reports one failure per duplicated value."""

    def find_failures(warehouse: Warehouse) -> DataFrame:
        return rules.find_duplicate_values(warehouse[model], column)

    return Check(model, "unique", find_failures, (column,))


def accepted_values(
    model: str, column: str, allowed_values: Collection[object]
) -> Check:
    """Build a check that reports one failure per distinct value outside ``allowed_values``."""

    def find_failures(warehouse: Warehouse) -> DataFrame:
        return rules.find_unexpected_values(warehouse[model], column, allowed_values)

    return Check(model, "accepted_values", find_failures, (column,))


def relationships(
    model: str, foreign_key: str, parent_model: str, parent_key: str
) -> Check:
    """Build a referential integrity check that reports one failure per orphaned row."""

    def find_failures(warehouse: Warehouse) -> DataFrame:
        child_df = warehouse[model].select(
            *dict.fromkeys([*_ROW_ID_COLUMNS[model], foreign_key])
        )
        return rules.find_orphaned_rows(
            child_df, foreign_key, warehouse[parent_model], parent_key
        )

    def flag_candidates(df: DataFrame, warehouse: Warehouse) -> DataFrame:
        parent_keys_df = (
            warehouse[parent_model]
            .selectExpr(f"{parent_key} AS {foreign_key}", "TRUE AS found")
            .distinct()
        )
        is_candidate = expr("suspect OR found IS NULL")
        return (
            lookup(df, parent_keys_df, foreign_key)
            .withColumn("suspect", is_candidate)
            .drop("found")
        )

    prefilter = flag_candidates if parent_model in _SMALL_DIMENSIONS else None
    return Check(
        model,
        "relationships",
        find_failures,
        (foreign_key,),
        (parent_model,),
        screen=prefilter,
        needs=(foreign_key,),
    )


def _make_prefilter(
    build_predicate: Callable[[Policy], str],
) -> Callable[[DataFrame, Warehouse], DataFrame]:
    def flag_candidates(df: DataFrame, warehouse: Warehouse) -> DataFrame:
        return df.withColumn(
            "suspect", expr(f"suspect OR {build_predicate(warehouse.policy)}")
        )

    return flag_candidates


def _find_duplicate_line_keys(warehouse: Warehouse) -> DataFrame:
    return warehouse.line_key_faults.filter("order_line_key IS NOT NULL")


def _check_header_totals(warehouse: Warehouse) -> DataFrame:
    mismatches = invariants.find_header_total_mismatches(
        warehouse.fct_order_lines,
        warehouse.conform_orders,
        warehouse.policy.tolerances.per_line,
    )
    # Orders with no lines are covered by the dropped-lines audit.
    return mismatches.filter("line_count > 0")


def _check_returns_plausible(warehouse: Warehouse) -> DataFrame:
    window_days = warehouse.policy.periods.return_window_days
    return invariants.find_implausible_returns(
        warehouse.fct_order_lines, warehouse.fct_returns, window_days
    )


def _check_version_overlaps(warehouse: Warehouse) -> DataFrame:
    return invariants.find_version_overlaps(warehouse.dim_product)


def _check_negative_ad_spend(warehouse: Warehouse) -> DataFrame:
    spend = warehouse.fct_ad_spend.select(*_ROW_ID_COLUMNS["fct_ad_spend"], "spend")
    return rules.find_negative_values(spend, "spend")


def _check_revenue_waterfall(warehouse: Warehouse) -> DataFrame:
    tolerance = warehouse.policy.tolerances.per_line
    return invariants.find_waterfall_mismatches(warehouse.fct_order_lines, tolerance)


def _check_orphan_share(warehouse: Warehouse) -> DataFrame:
    orphan_share = invariants.orphan_share(
        warehouse.quarantine_returns, warehouse.sales
    )
    return orphan_share.filter(
        f"observed_share > {warehouse.policy.tolerances.orphan_share}"
    )


SUITES = {
    "staging": (
        not_null(
            "stage_orders",
            "order_id",
            "order_date",
            "customer_key",
            "order_net_revenue",
        ),
        accepted_values("stage_orders", "shipping_zone", SHIPPING_ZONES),
        not_null(
            "stage_order_lines", "order_line_key", "order_id", "order_date", "quantity"
        ),
        Check(
            "stage_order_lines",
            "unique",
            _find_duplicate_line_keys,
            ("order_line_key",),
        ),
        not_null("stage_returns", "return_id", "return_date", "quantity_returned"),
        unique("stage_returns", "return_id"),
        accepted_values("stage_returns", "return_reason", RETURN_REASONS),
        not_null("stage_customers", "customer_key", "email"),
        unique("stage_customers", "customer_key"),
        not_null(
            "dim_product", "product_key", "sku", "valid_from", "valid_to", "list_price"
        ),
        unique("dim_product", "product_key"),
        not_null("dim_geography", "state_code"),
        unique("dim_geography", "state_code"),
        accepted_values("dim_geography", "census_region", CENSUS_REGIONS),
        not_null("fct_ad_spend", "spend_date", "spend"),
    ),
    "marts": (
        not_null("dim_date", "date_key", "date_day"),
        unique("dim_date", "date_key"),
        unique("dim_date", "date_day"),
        not_null("dim_product", "product_key"),
        unique("dim_product", "product_key"),
        accepted_values("dim_product", "category", CATEGORIES),
        not_null("dim_customer", "customer_key", "cohort_month"),
        unique("dim_customer", "customer_key"),
        relationships(
            "dim_customer", "home_geography_key", "dim_geography", "geography_key"
        ),
        not_null("dim_geography", "geography_key", "shipping_zone"),
        unique("dim_geography", "geography_key"),
        not_null("dim_channel", "channel_key"),
        unique("dim_channel", "channel_key"),
        not_null(
            "fct_order_lines",
            "order_line_key",
            "order_date_key",
            "product_key",
            "customer_key",
            "geography_key",
            "acquisition_channel_key",
            "net_revenue",
            "cm2",
        ),
        unique("fct_order_lines", "order_line_key"),
        relationships("fct_order_lines", "order_date_key", "dim_date", "date_key"),
        relationships("fct_order_lines", "product_key", "dim_product", "product_key"),
        relationships(
            "fct_order_lines", "customer_key", "dim_customer", "customer_key"
        ),
        relationships(
            "fct_order_lines", "geography_key", "dim_geography", "geography_key"
        ),
        relationships(
            "fct_order_lines", "acquisition_channel_key", "dim_channel", "channel_key"
        ),
        not_null("fct_returns", "return_id", "order_line_key"),
        unique("fct_returns", "return_id"),
        relationships(
            "fct_returns", "order_line_key", "fct_order_lines", "order_line_key"
        ),
        not_null("fct_ad_spend", "ad_spend_key"),
        unique("fct_ad_spend", "ad_spend_key"),
        relationships("fct_ad_spend", "channel_key", "dim_channel", "channel_key"),
        not_null(
            "fct_channel_economics_monthly", "month_start", "acquisition_channel_key"
        ),
        not_null("fct_customer_cohorts", "cohort_month", "months_since_first"),
    ),
    "invariants": (
        Check("dim_product", "version_overlaps", _check_version_overlaps),
        Check(
            "fct_ad_spend",
            "negative_ad_spend",
            _check_negative_ad_spend,
            screen=_make_prefilter(lambda _: "spend < 0"),
            needs=("spend",),
        ),
        Check(
            "fct_order_lines",
            "revenue_waterfall",
            _check_revenue_waterfall,
            screen=_make_prefilter(
                lambda policy: invariants.has_waterfall_mismatch(
                    policy.tolerances.per_line
                )
            ),
            needs=invariants.WATERFALL_COLUMNS,
        ),
        Check(
            "fct_order_lines",
            "header_totals",
            _check_header_totals,
            also_reads=("conform_orders",),
        ),
        Check(
            "fct_returns",
            "returns_plausible",
            _check_returns_plausible,
            screen=_make_prefilter(lambda _: invariants.RETURNS_EXCEED_QUANTITY),
            needs=("quantity", "units_returned"),
            screen_on="fct_order_lines",
        ),
        Check(
            "quarantine_returns", "orphan_share", _check_orphan_share, severity="warn"
        ),
    ),
}
ALL_CHECKS = tuple(check for checks in SUITES.values() for check in checks)


def find_failing_rows(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Run the checks grouped by model and return each test's failures as JSON in ``offending_row``."""

    def run_check(check: Check, candidates_df: DataFrame | None) -> DataFrame:
        check_warehouse = warehouse
        if check.screen and candidates_df is not None:
            # Pass the check's model explicitly, or it would be built from another model's prefiltered rows.
            unfiltered_tables = {check.model: warehouse[check.model]}
            check_warehouse = warehouse.using(
                **unfiltered_tables | {check.runs_with: candidates_df}
            )
        failures = check.find(check_warehouse)
        column_name_expr = (
            "column_name"
            if "column_name" in failures.columns
            else literal(check.columns[0])
        )
        detail_columns = ", ".join(
            column for column in failures.columns if column != "column_name"
        )
        return failures.selectExpr(
            f"'{check.suite}' AS suite",
            f"'{check.model}' AS model",
            f"string({column_name_expr}) AS column_name",
            f"'{check.test_name}' AS test_name",
            f"to_json(struct({detail_columns})) AS offending_row",
        )

    def run_model_checks(model: str) -> DataFrame:
        model_checks = [check for check in checks if check.runs_with == model]
        prefilter_checks, candidates_df = [
            check for check in model_checks if check.screen
        ], None
        # A shared scan is not worth the overhead for two or fewer prefilters.
        if len(prefilter_checks) > 2:
            flagged_df = warehouse[model].withColumn("suspect", lit(False))
            required_columns = list(_ROW_ID_COLUMNS.get(model, ()))
            for check in prefilter_checks:
                flagged_df = check.screen(flagged_df, warehouse)
                required_columns += check.needs or flagged_df.columns
            candidates_df = materialize(
                flagged_df.filter("suspect").select(*dict.fromkeys(required_columns))
            )
        return materialize(
            union_by_name(run_check(check, candidates_df) for check in model_checks)
        )

    models = dict.fromkeys(check.runs_with for check in checks)
    return union_by_name(
        map_in_parallel(warehouse.spark, run_model_checks, models).values()
    )


def summarize_checks(
    checks: Sequence[Check], failures: DataFrame, skipped: Sequence[Check] = ()
) -> DataFrame:
    """Return one row per test with its failure count and status: pass, warn, fail or skipped."""
    values_sql = ", ".join(
        f"""('{check.suite}', '{check.model}', string({literal(column)}), '{check.test_name}',
             '{check.severity}', {check not in skipped})"""
        for check in checks
        for column in check.columns
    )
    declared_tests = failures.sparkSession.sql(
        f"VALUES {values_sql} AS tests({', '.join(_TEST_KEY)}, severity, ran)"
    )
    failure_counts = failures.groupBy(*_TEST_KEY).agg(*named_columns(found="count(*)"))
    return merge_aggregates(declared_tests, failure_counts, on=_TEST_KEY).selectExpr(
        *_TEST_KEY,
        "IF(ran, coalesce(found, 0), NULL) AS failures",
        "CASE WHEN NOT ran THEN 'skipped' WHEN found > 0 THEN severity ELSE 'pass' END AS status",
    )


def run_checks(
    warehouse: Warehouse, checks: Sequence[Check], store: MartStore
) -> Outcome:
    """Run all checks, even if some fail, and write ``test_failures`` and ``test_results``."""
    return save_check_results(store, checks, find_failing_rows(warehouse, checks))


def save_check_results(
    store: MartStore,
    checks: Sequence[Check],
    failures: DataFrame,
    skipped: Sequence[Check] = (),
) -> Outcome:
    """Write the failing rows and test summary, overwriting the previous run's results."""
    saved_failures = store.table("test_failures").replace(failures)
    results = store.table("test_results").replace(
        summarize_checks(checks, saved_failures, skipped)
    )
    return Outcome.of_checks("tests", results)
