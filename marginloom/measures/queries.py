"""Measure queries at standard grains, computed from an input folder or stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.measures import calendar, cohorts, margins, marketing
from marginloom.measures.requests import evaluate_measures
from marginloom.operators.grains import build_cube_grains, build_grains
from marginloom.operators.joins import union_by_name
from marginloom.plans.store import LAYERS, MartStore, StoredMarts, open_warehouse
from marginloom.plans.warehouse import CHANNEL_COLUMNS
from marginloom.warehouse.rollups import LINE_AMOUNTS

_DIMENSION_COLUMNS = (
    "order_date",
    "acquisition_channel_key",
    "geography_key",
    "category",
)
_COUNT_COLUMNS = ("order_id", "customer_key", "quantity", "units_returned")
_MARGIN_COLUMNS = (
    *_DIMENSION_COLUMNS,
    "sales_channel",
    *_COUNT_COLUMNS,
    *LINE_AMOUNTS.values(),
)
_MARKETING_COLUMNS = (
    *_DIMENSION_COLUMNS,
    "customer_key",
    "is_first_order",
    "net_revenue",
    "cm2",
)

_MARKETING_GRAINS = {
    "total": (),
    "year": ("cal_year",),
    "year_channel": ("cal_year", "channel"),
    "year_category": ("cal_year", "category"),
    "year_state": ("cal_year", "state_code"),
    "year_channel_category": ("cal_year", "channel", "category"),
}

_FAR_ZONE_REPEAT_FILTERS = {
    "shipping_zone_band": ["Far (Z6-Z8)"],
    "is_repeat_customer": [True],
}
# View name -> (period column, grouping attribute, filters).
_VIEWS = {
    "channel": ("month_start", "channel", {}),
    "category": ("month_start", "category", {}),
    "state": ("month_start", "state_code", {}),
    "far_repeat": ("year_start", "category", _FAR_ZONE_REPEAT_FILTERS),
    "holiday": (
        "year_start",
        "channel",
        {"cal_quarter": [4], "channel": ["Affiliate", None]},
    ),
}
_VIEW_MEASURES = (
    "orders",
    "net_revenue",
    "cm2",
    "refunds",
    "cash_refunds",
    "ad_spend",
    "cm3",
)
_SLICED_MARTS = (*LAYERS[0], *LAYERS[1], "fct_returns")


def margin_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line measures at every combination of year, channel, category and region."""
    marts = open_warehouse(spark, data_dir).materialized(
        fct_order_lines=_MARGIN_COLUMNS
    )
    cube = build_cube_grains("cal_year", "channel", "category", "census_region")
    grains = {label.replace("cal_year", "order_year"): by for label, by in cube.items()}
    return margins.compute_margin_measures(marts, grains).withColumnRenamed(
        "cal_year", "order_year"
    )


def guarded_marketing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cm3 and marketing ratios at six grains; null at grains with no spend reporting."""
    marts = open_warehouse(spark, data_dir).with_line_fact(*_MARKETING_COLUMNS)
    return marketing.compute_marketing_measures(marts, _MARKETING_GRAINS)


def storefront_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual margins per storefront to separate trade orders from retail orders."""
    marts = open_warehouse(spark, data_dir).materialized(
        fct_order_lines=_MARGIN_COLUMNS
    )
    by = ("cal_year", "sales_channel")
    return margins.compute_margin_measures(marts, build_grains(by)).select(
        *by,
        "orders",
        "customers",
        "net_revenue",
        "cm2",
        "cm2_margin",
        "aov",
        "unit_return_rate",
    )


def retail_calendar_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual cm3 for Black Friday weekend, other holiday season days and all other days."""
    marts = open_warehouse(spark, data_dir).with_line_fact(*_MARKETING_COLUMNS)
    by = ("cal_year", "is_holiday_season", "is_bfcm")
    return marketing.compute_marketing_measures(marts, build_grains(by)).select(
        *by, "net_revenue", "cm2", "ad_spend", "cm3", "cm3_margin", "mer"
    )


def return_reason_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and cost of size-related returns by sale year, channel and category."""
    marts = open_warehouse(spark, data_dir).materialized(
        fct_order_lines=(*_DIMENSION_COLUMNS, "order_line_key", "product_key")
    )
    return margins.compute_return_reason_measures(
        marts, build_cube_grains("cal_year", "channel", "category")
    )


def cleaning_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much margins rely on imputed costs and corrected prices, by year and category."""
    marts = open_warehouse(spark, data_dir)
    return margins.compute_cleaning_measures(
        marts, build_cube_grains("cal_year", "category")
    )


def category_sku_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up margins from SKU to total, flagging SKUs that lose money only after fulfillment."""
    return margins.build_category_sku_matrix(
        open_warehouse(spark, data_dir).fct_order_lines
    )


def cohort_ltv_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, cumulative lifetime value and payback by cohort year, channel and age."""
    marts = open_warehouse(spark, data_dir).with_line_fact(*CHANNEL_COLUMNS)
    return cohorts.compute_cohort_measures(
        marts.fct_customer_cohorts, marts.fct_channel_economics_monthly
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's monthly revenue and cm3 with the same month of the prior year."""
    monthly = (
        open_warehouse(spark, data_dir)
        .with_cleaned_inputs()
        .fct_channel_economics_monthly
    )
    return calendar.compute_year_over_year(_with_channel(monthly), by=["channel"])


def year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date net revenue and cm2 by channel and calendar day."""
    marts = open_warehouse(spark, data_dir)
    return calendar.compute_year_to_date(
        _with_channel(marts.fct_order_lines), marts.policy.periods, by=["channel"]
    )


def cash_basis_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly refunds by sale date with refunds by payment date."""
    marts = open_warehouse(spark, data_dir).materialized(
        fct_order_lines=(
            *_DIMENSION_COLUMNS,
            "order_line_key",
            "product_key",
            "refund_amount",
        )
    )
    return calendar.cash_basis_refunds(marts.sales, marts.fct_returns)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company-wide monthly and annual KPIs with prior-year comparisons."""
    marts = open_warehouse(spark, data_dir)
    return calendar.build_executive_summary(marts.fct_order_lines, marts.fct_ad_spend)


def slice_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margins and cash refunds for five predefined views, publishing marts if needed."""
    marts = open_warehouse(spark, data_dir)
    if not isinstance(marts, StoredMarts):
        marts = MartStore.at(spark, None).publish(marts, _SLICED_MARTS)
    return union_by_name(
        evaluate_measures(
            marts, _VIEW_MEASURES, [period, attribute], filters
        ).selectExpr(
            f"'{view}' AS request",
            f"{period} AS period_start",
            f"{attribute} AS member",
            *_VIEW_MEASURES,
        )
        for view, (period, attribute, filters) in _VIEWS.items()
    )


def _with_channel(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("acquisition_channel_key", "channel")
