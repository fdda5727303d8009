"""Profitability report sections, built from the data marts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from marginloom.analyses import (
    channels,
    customers,
    geography,
    orders,
    overview,
    products,
    scenarios,
)
from marginloom.plans.parallel import map_in_parallel
from marginloom.plans.warehouse import Warehouse
from marginloom.quality.audits import quality_disclosure
from marginloom.sources.scratch import checkpoint, materialize

# Order line columns required by the margin, product, discount and channel sections.
FINDING_COLUMNS = (
    """* EXCEPT (line_number, order_date_key, sales_channel, discount_code, billable_weight_lbs,
                 discount_rate, unit_cost_is_imputed, price_was_corrected)""",
)

# Sections that are derived from other sections rather than from the marts.
_ANALYSIS_DEPENDENCIES = {
    "margin_bridge": ("yearly_trend",),
    "recovery_scenarios": (
        "worst_skus_vs_rest",
        "channel_scorecard",
        "headline_waterfall",
        "deep_discount_segment",
        "zone_discount_matrix",
    ),
}

# Sections that depend on order totals across all years.
_ALL_ORDER_ANALYSES = {"deep_far_quadrants", "ltv_cac_365"}
# Sections that depend on the fiscal year's SKU margins, or on its orders by zone and discount band.
_SKU_ANALYSES = {"sku_profitability", "worst_skus_vs_rest"}
_DISCOUNT_ANALYSES = {"zone_discount_matrix", "deep_discount_segment"}


class Report:
    """Report for the policy's fiscal year, exposing each analysis as a DataFrame attribute."""

    def __init__(self, marts: Warehouse):
        self.marts = marts
        self.periods = marts.policy.periods
        self.thresholds = marts.policy.thresholds
        self.year = self.periods.fiscal_year
        self._computed: set[str] = set()

    def __getitem__(self, section: str) -> DataFrame:
        return getattr(self, section)

    def compute(self, *sections: str) -> Report:
        """Compute the given sections in parallel and checkpoint them to avoid recomputation."""

        def checkpoint_section(section: str) -> None:
            if section not in self._computed:
                setattr(self, section, checkpoint(self[section]))
                self._computed.add(section)

        base_sections = [
            base
            for name in sections
            for base in _ANALYSIS_DEPENDENCIES.get(name, [name])
        ]
        self._compute_shared(set(base_sections) - self._computed)
        map_in_parallel(
            self.marts.spark, checkpoint_section, dict.fromkeys(base_sections)
        )
        map_in_parallel(
            self.marts.spark,
            checkpoint_section,
            _ANALYSIS_DEPENDENCIES.keys() & sections,
        )
        return self

    def _compute_shared(self, pending: set[str]) -> None:
        """Materialize the intermediate aggregates shared by multiple ``pending`` sections."""
        if _ALL_ORDER_ANALYSES <= pending:
            self._order_totals = self._all_order_totals = materialize(
                self._all_order_totals
            )
        if _DISCOUNT_ANALYSES <= pending:
            band_totals = orders.aggregate_discount_bands(
                self._order_totals, self.year, self.thresholds
            )
            self._order_totals = checkpoint(band_totals)
        if _SKU_ANALYSES <= pending:
            self._product_sales = materialize(
                products.aggregate_product_sales(self._this_year, self.year)
            )
            self._sku_margins = materialize(self._sku_margins)

    @property
    def _fact(self) -> DataFrame:
        return self.marts.fct_order_lines

    @cached_property
    def _this_year(self) -> DataFrame:
        return self.marts.lines_of(self.year)

    @cached_property
    def headline_waterfall(self) -> DataFrame:
        return overview.headline_waterfall(
            self._this_year, self.marts.fct_ad_spend, self.year
        )

    @cached_property
    def prior_year_waterfall(self) -> DataFrame:
        year = self.year - 1
        return overview.headline_waterfall(
            self.marts.lines_of(year), self.marts.fct_ad_spend, year
        )

    @cached_property
    def yearly_trend(self) -> DataFrame:
        return overview.yearly_trend(
            self._fact, self.marts.fct_ad_spend, self.marts.dim_product
        )

    @cached_property
    def margin_bridge(self) -> DataFrame:
        return overview.margin_bridge(self.yearly_trend)

    @cached_property
    def monthly_margin(self) -> DataFrame:
        return overview.monthly_margin(self.marts.sales, self.marts.fct_ad_spend)

    @cached_property
    def _product_sales(self) -> DataFrame:
        """Fiscal year order lines, pre-aggregated by cost version when shared by multiple sections."""
        return self._this_year

    @cached_property
    def _sku_margins(self) -> DataFrame:
        return products.compute_sku_margins(
            self._product_sales,
            self.marts.dim_product,
            self.year,
            self.thresholds.yearly_min_units,
        )

    @cached_property
    def sku_profitability(self) -> DataFrame:
        return products.sku_profitability(self._sku_margins)

    @cached_property
    def worst_skus(self) -> DataFrame:
        return products.worst_skus(
            self._fact,
            self.thresholds.all_time_min_units,
            self.thresholds.worst_sku_count,
        )

    @cached_property
    def worst_skus_vs_rest(self) -> DataFrame:
        worst = products.get_least_profitable(
            self._sku_margins, self.thresholds.worst_sku_count
        )
        return products.compare_worst_skus_to_rest(
            self._product_sales, self.marts.fct_returns, worst, self.year
        )

    @cached_property
    def all_time_worst_vs_rest(self) -> DataFrame:
        returns = self.marts.fct_returns
        return products.compare_worst_skus_to_rest(
            self._this_year, returns, self.worst_skus, self.year
        )

    @cached_property
    def category_margins(self) -> DataFrame:
        return products.category_margins(self._product_sales, self.year)

    @cached_property
    def zone_gradient(self) -> DataFrame:
        return geography.zone_gradient(
            self._this_year, self.marts.dim_geography, self.year
        )

    @cached_property
    def _order_totals(self) -> DataFrame:
        """Fiscal year order totals, replaced by ``aggregate_discount_bands`` output when shared."""
        return orders.aggregate_orders(self._this_year)

    @cached_property
    def _all_order_totals(self) -> DataFrame:
        return orders.aggregate_orders(self._fact)

    @cached_property
    def zone_discount_matrix(self) -> DataFrame:
        return orders.zone_discount_matrix(
            self._order_totals, self.year, self.thresholds
        )

    @cached_property
    def deep_discount_segment(self) -> DataFrame:
        return orders.deep_discount_segment(
            self._order_totals, self.year, self.thresholds
        )

    @cached_property
    def deep_far_quadrants(self) -> DataFrame:
        return orders.deep_far_quadrants(self._all_order_totals, self.thresholds)

    @cached_property
    def channel_scorecard(self) -> DataFrame:
        monthly = self.marts.fct_channel_economics_monthly
        return channels.channel_scorecard(monthly, self.marts.sales, self.year)

    @cached_property
    def channel_rank_inversion(self) -> DataFrame:
        return channels.channel_rank_inversion(
            self.marts.sales, self.marts.fct_ad_spend, self.marts.dim_channel
        )

    @cached_property
    def ltv_cac(self) -> DataFrame:
        return customers.ltv_cac(
            self.marts.fct_customer_cohorts,
            self.marts.fct_channel_economics_monthly,
            self.periods,
        )

    @cached_property
    def ltv_cac_365(self) -> DataFrame:
        margins = orders.with_customers(
            self._all_order_totals, self.marts.conform_orders
        )
        return customers.compute_ltv_cac_by_days(
            margins, self.marts.acquisitions, self.marts.fct_ad_spend, self.periods
        )

    @cached_property
    def ltv_curves(self) -> DataFrame:
        return customers.ltv_curves(self.marts.fct_customer_cohorts, self.periods)

    @cached_property
    def first_order_economics(self) -> DataFrame:
        return customers.first_order_economics(self._fact)

    @cached_property
    def quality_disclosure(self) -> DataFrame:
        marts = self.marts
        return quality_disclosure(
            marts.sales, marts.dim_product, marts.cleaning_summary
        )

    @cached_property
    def recovery_scenarios(self) -> DataFrame:
        names = self.marts.policy.channels
        scenario_dfs = [
            scenarios.simulate_return_reduction(
                self.worst_skus_vs_rest, self.thresholds
            ),
            scenarios.simulate_delisting(self.worst_skus_vs_rest),
            scenarios.discount_cap(
                self.deep_discount_segment, self.zone_discount_matrix, self.thresholds
            ),
            scenarios.simulate_channel_parity(
                self.channel_scorecard, names.affiliate, names.affiliate_peer
            ),
        ]
        return scenarios.recovery_scenarios(scenario_dfs, self.headline_waterfall)
