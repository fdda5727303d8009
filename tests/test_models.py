"""Tests for model estimates against brute-force results, held-out data or simulated effects."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from marginloom.models import queries
from marginloom.models.freight import fit_freight_tariff
from marginloom.models.holdouts import holdout_lift
from marginloom.models.incrementality import (
    aggregate_channel_days,
    estimate_spend_incrementality,
)
from marginloom.models.return_effects import solve_fixed_point
from marginloom.models.return_risk import score_return_risk
from marginloom.plans.store import MartStore
from marginloom.plans.warehouse import Warehouse
from marginloom.policy import Channels
from marginloom.sources.tables import create_local_dataframe
from tests.shop import make_dataframe, make_order, make_warehouse
from tests.support import (
    DuckDBOracle,
    assert_row_values,
    collect_by_key,
    collect_one,
    collect_dicts,
    sample_dir,
)

TARIFF_COEFFICIENTS = ("base_fee", "fee_per_zone", "rate_per_lb", "rate_per_lb_zone")


@pytest.fixture(scope="module", params=["odd", "sample"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


@pytest.fixture(scope="module")
def exact(data_dir) -> DuckDBOracle:
    return DuckDBOracle(data_dir)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, exact):
    group_cols = ("grain", "month_start", "channel", "category")
    exact_counts = exact.ask("""SELECT CASE grouping(month_start, channel, category)
                      WHEN 0 THEN 'month_channel_category' WHEN 1 THEN 'month_channel'
                      WHEN 5 THEN 'channel' WHEN 6 THEN 'category' WHEN 7 THEN 'total' END AS grain,
                  month_start, channel, category, count(*) AS line_count,
                  count(DISTINCT order_id) AS orders, count(DISTINCT customer_key) AS customers
           FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start,
                        acquisition_channel_key AS channel FROM fct_order_lines)
           GROUP BY CUBE (month_start, channel, category) HAVING grain IS NOT NULL""")
    expected = collect_by_key(exact_counts, *group_cols)
    estimates = collect_by_key(
        queries.approx_distinct_rollup(spark, data_dir), *group_cols
    )
    assert estimates.keys() == expected.keys()
    for key, expected_row in expected.items():
        assert estimates[key]["line_count"] == expected_row["line_count"]
        for name in ("orders", "customers"):
            assert estimates[key][f"approx_{name}"] == pytest.approx(
                expected_row[name], rel=0.05, abs=2
            )


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir, exact):
    groups = defaultdict(list)
    for row in collect_dicts(
        exact.ask("SELECT * FROM order_margins WHERE cm2 NOT NULL ORDER BY cm2")
    ):
        groups[row["order_date"].year, row["channel"], row["shipping_zone"]].append(
            row["cm2"]
        )
    quantiles_df = queries.approx_margin_quantiles(spark, data_dir)
    estimates = collect_by_key(quantiles_df, "order_year", "channel", "shipping_zone")
    assert estimates.keys() == groups.keys()
    for key, values in groups.items():
        row, n = estimates[key], len(values)
        assert (row["orders"], row["loss_orders"]) == (
            n,
            sum(value < 0 for value in values),
        )
        for percent in (5, 50, 95):
            min_rank = max((percent - 1) * n // 100, 1)
            max_rank = math.ceil((percent + 1) * n / 100)
            assert row[f"cm2_p{percent:02}"] in values[min_rank - 1 : max_rank]


def test_return_effects_match_naive_fixed_point_iteration(spark, data_dir, exact):
    lines_pdf = exact.ask(
        """SELECT sku, acquisition_channel_key AS channel, quantity, units_returned
           FROM fct_order_lines
           WHERE channel NOT NULL AND quantity > 0 AND units_returned BETWEEN 0 AND quantity"""
    ).to_pandas()
    sold_pdf, returned_pdf = (
        lines_pdf.pivot_table(column, "sku", "channel", "sum", fill_value=0)
        for column in ("quantity", "units_returned")
    )
    units = sold_pdf.to_numpy(float)
    returns = returned_pdf.to_numpy(float)
    channel_effects = np.ones(units.shape[1])
    for _ in range(20000):
        sku_effects = (returns.sum(1) + 20 * returns.sum() / units.sum()) / (
            20 + units @ channel_effects
        )
        channel_effects = (returns.sum(0) + 20) / (20 + sku_effects @ units)
    expected = {
        ("sku", name): effect for name, effect in zip(sold_pdf.index, sku_effects)
    }
    expected |= {
        ("channel", name): effect
        for name, effect in zip(sold_pdf.columns, channel_effects)
    }
    fitted = collect_by_key(
        queries.adjusted_return_rates(spark, data_dir), "kind", "member"
    )
    assert {key: row["effect"] for key, row in fitted.items()} == pytest.approx(
        expected, rel=1e-8
    )


@pytest.mark.parametrize("volume", [1, 10**3, 10**6])
def test_fixed_point_solver_converges_with_weak_prior(spark, volume):
    rng = np.random.default_rng(volume)
    units = volume * rng.pareto(1.2, (300, 12)) * (rng.random((300, 12)) < 0.4)
    returns = units * rng.uniform(0.02, 0.5, (300, 1)) * rng.uniform(0.5, 1.9, 12)

    def update_effects(current_df):
        log_channel_effects = [row.guess for row in sorted(current_df.collect())]
        sku_effects = (returns.sum(1) + 4) / (20 + units @ np.exp(log_channel_effects))
        next_log_effects = np.log((returns.sum(0) + 20) / (20 + sku_effects @ units))
        return create_local_dataframe(
            spark, list(enumerate(next_log_effects)), "id bigint, image double"
        )

    solution_df = solve_fixed_point(update_effects, spark.range(12, numPartitions=2))
    assert dict(update_effects(solution_df).collect()) == pytest.approx(
        dict(solution_df.collect()), abs=1e-11
    )


def test_tariff_fit_matches_numpy(spark, data_dir, exact):
    orders_pdf = exact.ask("""SELECT year(order_date) AS year, shipping_zone AS zone,
                  order_billable_weight_lbs::DOUBLE AS weight, shipping_cost::DOUBLE AS cost
           FROM conform_orders WHERE shipping_zone BETWEEN 2 AND 8""").to_pandas()
    fits = collect_by_key(queries.freight_tariff_fit(spark, data_dir), "order_year")
    for year, pdf in orders_pdf.dropna().groupby("year"):
        fit = fits.pop(year)
        design = np.column_stack(
            [pdf.zone**0, pdf.zone, pdf.weight, pdf.zone * pdf.weight]
        )
        expected = pytest.approx(np.linalg.lstsq(design, pdf.cost)[0], rel=1e-8)
        assert fit["orders"] == len(pdf)
        assert [fit[name] for name in TARIFF_COEFFICIENTS] == (
            expected if len(pdf) >= 100 else [None] * 4
        )
    assert not fits


def test_tariff_coefficients_are_null_for_single_zone(spark):
    orders = [make_order(f"O{n}", customer_key=n, order_weight=n) for n in range(120)]
    fit_df = fit_freight_tariff(make_warehouse(spark, raw_orders=orders).conform_orders)
    assert fit_df.collect() == [(2024, 120, None, None, None, None, None)]


def test_return_risk_beats_category_baseline_on_held_out_sales(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    scored_pdf = queries.return_risk_model(spark, data_dir, str(tmp_path)).toPandas()
    held_out = DuckDBOracle(data_dir).ask(
        """SELECT *, avg(has_return::INT) FILTER (year(order_date) < 2025)
                         OVER (PARTITION BY category) AS category_rate
           FROM fct_order_lines QUALIFY order_date BETWEEN '2025-01-01' AND '2025-11-01'"""
    )
    joined_pdf = scored_pdf.merge(
        held_out.to_pandas(), on=["order_line_key", "has_return"]
    )
    assert len(joined_pdf) == len(scored_pdf) == held_out.num_rows
    mse = ((joined_pdf.return_probability - joined_pdf.has_return) ** 2).mean()
    assert mse < 0.97 * ((joined_pdf.category_rate - joined_pdf.has_return) ** 2).mean()
    stored_metrics = (
        MartStore(spark, str(tmp_path)).table("return_risk_accuracy").read().first()
    )
    assert stored_metrics.model_mse == pytest.approx(mse)


def test_return_risk_has_no_target_leakage(spark, odd_dir):
    fact_df = Warehouse.from_folder(spark, odd_dir).with_line_fact().fct_order_lines
    flipped_df = fact_df.selectExpr(
        "* EXCEPT (has_return)", "has_return != (year(order_date) > 2024) AS has_return"
    )

    def predict_probabilities(df) -> dict[str, float]:
        scored_df = score_return_risk(df, date(2024, 12, 31), date(2025, 11, 1))
        return dict(scored_df.select("order_line_key", "return_probability").collect())

    original_scores = predict_probabilities(fact_df)
    flipped_scores = predict_probabilities(flipped_df)
    assert original_scores == pytest.approx(flipped_scores)
    assert all(0 < probability < 1 for probability in original_scores.values())


def test_repeat_model_beats_base_rate_on_held_out_customers(spark):
    data_dir = sample_dir("sf0.01")
    scored_pdf = queries.repeat_purchase_model(spark, data_dir).toPandas()
    cohorts = DuckDBOracle(data_dir).ask(
        """SELECT year(cohort_month) = 2024 AS held_out, sum(customers)::INT AS customers,
                  sum(repeat_customers) / sum(customers) AS rate FROM repeat_rate GROUP BY 1"""
    )
    training, held_out = (
        collect_by_key(cohorts, "held_out")[flag] for flag in (False, True)
    )
    labeled_pdf = scored_pdf.dropna(subset="repeated").astype({"repeated": float})
    assert (len(labeled_pdf), labeled_pdf.repeated.mean()) == (
        held_out["customers"],
        held_out["rate"],
    )
    mse = ((labeled_pdf.repeat_probability - labeled_pdf.repeated) ** 2).mean()
    assert mse < 0.97 * ((training["rate"] - labeled_pdf.repeated) ** 2).mean()


def test_repeat_model_scores_customers_with_edge_case_first_orders(spark, odd_dir):
    scores = collect_by_key(
        queries.repeat_purchase_model(spark, odd_dir), "customer_key"
    )
    held_out_query = "SELECT * FROM first_orders WHERE year(first_order_date) > 2023"
    assert (
        scores.keys()
        == collect_by_key(
            DuckDBOracle(odd_dir).ask(held_out_query), "customer_key"
        ).keys()
    )
    assert all(0 < row["repeat_probability"] < 1 for row in scores.values())


def test_incrementality_controls_for_seasonal_confounding(spark):
    """Demand drives spend and sales in each paid channel, but only one has a causal spend effect."""
    rng, sales, spend = np.random.default_rng(3), [], []
    effects = {"Search Ads": 4.0, "Video Ads": 0.0, "Affiliate": 0.0}
    for day in (date(2023, 1, 1) + timedelta(n) for n in range(730)):
        demand = (1 + day.month / 6) * rng.uniform(0.7, 1.3)
        sales.append(("Word of Mouth", day, round(50000 * demand)))
        for channel, effect in effects.items():
            cost = round(100 * demand * rng.uniform(0.5, 1.5))
            spend.append((channel, day, cost, 9 * cost))
            sales.append(
                (channel, day, round(600 * demand + effect * cost + rng.normal(0, 40)))
            )
    spend += [("Search Ads", None, 11, 0), ("Podcasts", date(2031, 1, 1), 5, 0)]
    sales += [("Search Ads", date(2022, 5, 5), 13), ("Search Ads", date(2031, 1, 1), 4)]
    sales_schema = (
        "acquisition_channel_key string, order_date date, discounted_revenue int"
    )
    spend_schema = (
        "channel_key string, spend_date date, spend int, platform_reported_revenue int"
    )
    daily_df = aggregate_channel_days(
        create_local_dataframe(spark, sales, sales_schema).selectExpr(
            "*", "0.4 * discounted_revenue AS cm2"
        ),
        create_local_dataframe(spark, spend, spend_schema),
        make_dataframe(spark, "promo_windows", []),
    )
    estimates = collect_by_key(
        estimate_spend_incrementality(daily_df, Channels()), "channel"
    )
    assert {channel: row["advice"] for channel, row in estimates.items()} == {
        "Search Ads": "increase",
        "Video Ads": "reduce",
        "Affiliate": "paid_by_agreement",
        "Podcasts": "too_little_data",
    }
    for channel, row in estimates.items():
        assert row["ad_spend"] == sum(
            cost for name, _, cost, _ in spend if name == channel
        )
        assert row["checkout_revenue"] == sum(
            revenue for name, _, revenue in sales if name == channel
        )
    assert_row_values(estimates["Search Ads"], unfitted_spend=11, unfitted_revenue=17)
    for channel in ("Search Ads", "Video Ads"):
        assert estimates[channel]["incremental_roas"] == pytest.approx(
            effects[channel], abs=0.2
        )
        assert estimates[channel]["attributed_roas"] > effects[channel] + 5
    short_window_df = daily_df.where(
        "channel = 'Search Ads' AND day <= DATE'2023-01-12'"
    )
    short_window_fit = collect_one(
        estimate_spend_incrementality(short_window_df, Channels())
    )
    assert (
        short_window_fit["incremental_roas_low"]
        < estimates["Search Ads"]["incremental_roas_low"]
    )
    assert (
        short_window_fit["incremental_roas_low"]
        < 4
        < short_window_fit["incremental_roas_high"]
    )


def test_holdout_intervals_cover_true_effect_despite_seasonality_market_size_and_spillover(
    spark,
):
    rng = np.random.default_rng(0)
    start = date(2024, 11, 20)
    markets = []
    reports = []
    for market_id in range(200 * 30):
        test_id, position = divmod(market_id, 30)
        arm = "holdout" if position % 3 == 0 else "exposed"
        market_size = rng.uniform(300, 3000)
        markets.append(
            {
                "market_id": market_id,
                "test_id": test_id,
                "arm": arm if position else "withdrawn",
            }
        )
        for offset in range(0 if position == 1 else -3, 4):
            demand = market_size * (1.6 if offset >= 0 else 1)
            cost = round(
                demand * (0.01 if arm == "holdout" and 0 <= offset < 3 else 0.1)
            )
            revenue = round(demand * rng.uniform(0.8, 1.2) + 2.5 * cost)
            report = dict(
                report_id=len(reports),
                market_id=market_id,
                spend=cost,
                net_revenue=revenue,
            )
            reports.append(report | {"activity_date": start + timedelta(offset)})
    period = {
        "channel": "Video Ads",
        "starts_on": start,
        "ends_on": start + timedelta(2),
    }
    lift_df = holdout_lift(
        make_dataframe(
            spark,
            "holdout_tests",
            [period | {"test_id": test_id} for test_id in range(201)],
        ),
        make_dataframe(spark, "holdout_markets", markets),
        make_dataframe(
            spark,
            "holdout_days",
            [*reports, *reports[:99], {"report_id": -1, "market_id": 5}],
        ),
    )
    estimates = collect_by_key(lift_df, "test_id")
    assert_row_values(
        estimates.pop(200),
        incremental_roas=None,
        channel_roas=pytest.approx(2.5, abs=0.1),
    )
    assert_row_values(
        estimates[0], exposed_markets=19, holdout_markets=9, unused_markets=2
    )
    covered = [
        r["incremental_roas_low"] < 2.5 < r["incremental_roas_high"]
        for r in estimates.values()
    ]
    assert 0.92 < np.mean(covered) < 1


@pytest.mark.parametrize(
    "query",
    [
        queries.adjusted_return_rates,
        queries.approx_distinct_rollup,
        queries.approx_margin_quantiles,
        queries.freight_tariff_fit,
        queries.holdout_lift,
        queries.repeat_purchase_model,
        queries.return_risk_model,
        queries.spend_incrementality,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
