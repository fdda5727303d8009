"""Edge-case tests for measures and analyses: grain guards, boundaries, ties and missing periods."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from marginloom.analyses import customers, orders, scenarios
from marginloom.measures.calendar import compute_year_over_year, compute_year_to_date
from marginloom.measures.cohorts import compute_cohort_measures
from marginloom.measures.margins import compute_margin_measures
from marginloom.measures.marketing import compute_marketing_measures
from marginloom.measures.requests import evaluate_measures
from marginloom.operators.grains import build_grains
from marginloom.plans.report import Report
from marginloom.plans.warehouse import Warehouse
from marginloom.policy import Periods, Thresholds
from marginloom.sources.tables import create_local_dataframe
from tests.shop import make_line, make_order, make_ad_spend, make_warehouse
from tests.support import assert_row_values, collect_by_key, collect_one, sample_dir


@pytest.fixture(scope="module")
def one_sale(spark) -> Warehouse:
    return make_warehouse(spark).with_line_fact()


@pytest.fixture(scope="module")
def report(spark) -> Report:
    return Report(Warehouse.from_folder(spark, sample_dir("sf0.001")).with_line_fact())


def test_cm3_is_null_at_grains_without_ad_spend(one_sale):
    grains = build_grains(
        ["channel_type", "cal_quarter"], ["channel", "category"], ["census_region"]
    )
    by_grain = collect_by_key(compute_marketing_measures(one_sale, grains), "grain")
    assert_row_values(
        by_grain["channel_type,cal_quarter"], cm3="-9.40", mer=7.5, overstatement=1.4
    )
    for grain in ("channel,category", "census_region"):
        assert_row_values(
            by_grain[grain],
            cm2="0.60",
            new_customers=1,
            cm3=None,
            ad_spend=None,
            ncac=None,
        )


def test_cm3_is_null_for_filters_other_than_time_and_channel(one_sale):
    def compute_cm3(**filters: list) -> Decimal | None:
        return collect_one(
            compute_marketing_measures(one_sale, build_grains([]), filters)
        )["cm3"]

    assert compute_cm3(cal_year=[2024], is_paid_acquisition=[True]) == Decimal("-9.40")
    assert compute_cm3(category=["Outerwear"]) is None


def test_line_measures_can_be_sliced_by_any_dimension(one_sale):
    dimensions = [
        "product_name",
        "is_repeat_customer",
        "shipping_zone_band",
        "day_name",
    ]
    assert_row_values(
        collect_one(compute_margin_measures(one_sale, build_grains(dimensions))),
        product_name="Field Coat",
        day_name="Thu",
        orders=1,
        fulfillment_cost="34.40",
        cost_per_return=47.65,
        aov=150.0,
    )


def test_season_flags_are_set_for_orders_after_calendar_end(spark):
    marts = make_warehouse(spark, raw_orders=[make_order(order_date="2026-11-27")])
    seasons = evaluate_measures(marts, ["orders"], ["is_holiday_season", "is_bfcm"])
    assert seasons.collect() == [(True, True, 1)]


def test_pooled_cohorts_count_all_acquired_customers(spark):
    first_order_dates = {
        "A": "2024-01-05",
        "B": "2024-03-05",
        "C": "2024-03-06",
        "D": "2024-03-07",
    }
    headers = [
        make_order(name, customer_key=name, order_date=day)
        for name, day in first_order_dates.items()
    ]
    headers.append(make_order("A2", customer_key="A", order_date="2024-02-05"))
    lines = [
        make_line(f"{row['order_id']}-1", customer_key=row["customer_key"])
        for row in headers
    ]
    marts = make_warehouse(
        spark, raw_orders=headers, raw_order_lines=lines
    ).with_line_fact()
    pooled = compute_cohort_measures(
        marts.fct_customer_cohorts, marts.fct_channel_economics_monthly, by=()
    )
    second_month = collect_by_key(pooled, "months_since_first")[1]
    assert_row_values(
        second_month,
        cohort_customers=4,
        retention_rate=0.25,
        cumulative_ltv=5 * 48.25 / 4,
    )
    assert second_month["ltv_to_cac"] == pytest.approx(5 * 48.25 / 10)


def test_yoy_growth_is_null_when_prior_year_month_is_missing(spark):
    months = [date(2023, 3, 1), date(2024, 2, 1), date(2025, 2, 1), date(2025, 3, 1)]
    rows = [(month, 100 * n, 10) for n, month in enumerate(months, start=1)]
    monthly = create_local_dataframe(
        spark, rows, "month_start date, net_revenue int, cm3 int"
    )
    growth = (
        compute_year_over_year(monthly)
        .orderBy("month_start")
        .select("net_revenue_yoy")
        .collect()
    )
    assert [value for (value,) in growth] == [None, None, 0.5, None]


def test_ytd_totals_include_days_without_sales_and_reset_each_year(one_sale):
    days = collect_by_key(
        compute_year_to_date(one_sale.fct_order_lines, Periods()), "date_day"
    )
    assert len(days) == 1096
    assert_row_values(days[date(2024, 2, 28)], net_revenue_ytd="0")
    assert_row_values(days[date(2024, 12, 31)], net_revenue="0", net_revenue_ytd="75")
    assert_row_values(days[date(2025, 1, 1)], net_revenue_ytd="0")


def test_discount_depth_on_boundary_falls_in_higher_band(spark):
    discounts = ["0.38", "0.39", "0.74", "0.75", "0.92", "0.93", None]
    marts = make_warehouse(
        spark,
        raw_orders=[make_order(f"O{n}", customer_key=n) for n in range(7)],
        raw_order_lines=[
            make_line(f"O{n}-1", line_gross_revenue="3", line_discount=discount)
            for n, discount in enumerate(discounts)
        ],
    )
    totals = orders.aggregate_orders(marts.fct_order_lines)
    matrix = orders.zone_discount_matrix(totals, 2024, Thresholds())
    counts = dict(matrix.select("discount_band", "orders").collect())
    assert counts == {"0-12%": 1, "13-24%": 2, "25-30%": 2, "31%+": 2}


def test_tied_channels_get_average_rank(spark):
    channels = ["Search Ads", "Video Ads", "Affiliate", "Social Prospecting"]
    spend_and_revenue = [("0.30", "0.10"), ("21", "7"), ("1", "5")]
    marts = make_warehouse(
        spark,
        raw_orders=[
            make_order(name, customer_key=name, acquisition_channel=name)
            for name in channels
        ],
        raw_order_lines=[make_line(f"{name}-1") for name in channels],
        raw_ad_spend=[
            make_ad_spend(channel=name, spend=spend, platform_reported_revenue=revenue)
            for name, (spend, revenue) in zip(channels, spend_and_revenue)
        ],
    )
    ranks = dict(
        Report(marts).channel_rank_inversion.select("channel", "roas_rank").collect()
    )
    assert ranks == dict(zip(channels, [2.5, 2.5, 1.0, None]))


def test_repeat_flag_requires_second_purchase_within_window(spark):
    second_order_dates = {
        "same day": "2023-03-01",
        "last day": "2024-02-29",
        "too late": "2024-03-01",
    }
    headers = [make_order("young", customer_key="young", order_date="2025-01-01")]
    for name in (*second_order_dates, "retry", "retry"):
        headers.append(
            make_order(
                f"{name} {len(headers)}", customer_key=name, order_date="2023-03-01"
            )
        )
    for name, day in second_order_dates.items():
        headers.append(
            make_order(name, customer_key=name, order_date=day, order_net_revenue="1")
        )
    marts = make_warehouse(spark, raw_orders=headers)
    repeat_flags = customers.flag_repeat_customers(
        marts.conform_orders, marts.first_orders, Periods()
    )
    assert dict(repeat_flags.select("customer_key", "repeated").collect()) == {
        "same day": True,
        "last day": True,
        "too late": False,
        "retry": False,
        "young": None,
    }


def test_margin_bridge_effects_sum_to_total(report):
    effects = dict(report.margin_bridge.select("driver", "effect_pts").collect())
    assert effects.pop("total") == sum(effects.values()) != 0


def test_ltv_curves_end_at_channel_12_month_ltv(report):
    curve_points = (
        report.ltv_curves.orderBy("months_since_first")
        .select("channel", "cum_ltv")
        .collect()
    )
    assert dict(curve_points) == dict(
        report.ltv_cac.select("channel", "ltv_12m").collect()
    )


def test_recovery_levers_are_annualized_and_summed_before_rounding(spark):
    levers = spark.sql(
        """SELECT 4.2 AS return_fix_value, 4.2 AS discount_cap_value, 4.2 AS channel_parity_value,
                  -4.5 AS avoidable_returns, 0 AS delist_loss_ended, 0 AS delist_revenue_lost"""
    )
    result = collect_one(
        scenarios.recovery_scenarios([levers], spark.sql("SELECT 8 AS cm3"), years=3)
    )
    assert_row_values(
        result,
        return_fix_value=1,
        total_recovery=4,
        avoidable_returns=-2,
        share_of_cm3=0.5,
    )
