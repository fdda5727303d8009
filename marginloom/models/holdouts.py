"""Advertising lift from geo holdout tests, which pause a channel in randomly selected markets.

Both arms share the same seasonality, and normalizing by each arm's pre-test revenue controls for
market size. The remaining revenue difference divided by the spend difference is the channel's
incremental ROAS. Spend that leaks into holdout markets reduces both differences proportionally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.functions.expressions import named_columns
from marginloom.operators.joins import lookup
from marginloom.operators.regression import t_critical_95
from marginloom.sources.scratch import materialize

_ARMS = ("exposed", "holdout")


def holdout_lift(
    tests: DataFrame, markets: DataFrame, market_days: DataFrame
) -> DataFrame:
    """Estimate ``incremental_roas`` per test with a 95% confidence interval, and pool by channel.

    Markets in neither arm, or without a complete report both before and during the test, are
    counted as unused. An estimate requires one market per arm, and an interval requires two. Each
    channel's tests are pooled with inverse-variance weights.
    """
    market_means = materialize(_compute_market_means(tests, markets, market_days))

    def arm_difference_expr(amount_col: str) -> str:
        exposed, holdout = (_baseline_ratio_expr(amount_col, arm) for arm in _ARMS)
        return f"({exposed} - {holdout})"

    roas = (
        f"try_divide({arm_difference_expr('revenue')}, {arm_difference_expr('spend')})"
    )
    holdout_revenue, holdout_spend = (
        _baseline_ratio_expr(amount, "holdout") for amount in ("revenue", "spend")
    )
    organic_ratio = f"{holdout_revenue} - {roas} * {holdout_spend}"
    estimates = materialize(
        market_means.groupBy("test_id").agg(
            *named_columns(
                **{f"{arm}_markets": f"count_if(arm = '{arm}')" for arm in _ARMS}
            ),
            *named_columns(
                unused_markets="count_if(arm IS NULL)",
                extra_spend=arm_difference_expr("spend"),
            ),
            *named_columns(incremental_roas=roas, organic=organic_ratio),
        )
    )
    arm_variances = (
        f"""try_divide(sum(IF(arm = '{arm}', error * error, 0)) * count_if(arm = '{arm}'),
            pow(sum(IF(arm = '{arm}', baseline, 0)), 2) * (count_if(arm = '{arm}') - 1))"""
        for arm in _ARMS
    )
    roas_variances = (
        lookup(market_means, estimates, "test_id")
        .selectExpr(
            "*", "revenue - incremental_roas * spend - organic * baseline AS error"
        )
        .groupBy("test_id")
        .agg(
            *named_columns(
                variance=f"try_divide({' + '.join(arm_variances)}, pow(max(extra_spend), 2))"
            )
        )
    )
    margin_of_error = f"{t_critical_95('(least(exposed_markets, holdout_markets) - 1)')} * sqrt(variance)"
    weighted_sum = "sum(try_divide({}, variance)) OVER (PARTITION BY channel)"
    count_cols = [f"{group}_markets" for group in (*_ARMS, "unused")]
    return (
        tests.join(estimates, "test_id", "left")
        .join(roas_variances, "test_id", "left")
        .select(
            *tests.columns,
            *named_columns(**{name: f"coalesce({name}, 0)" for name in count_cols}),
            "incremental_roas",
            *named_columns(
                incremental_roas_low=f"incremental_roas - {margin_of_error}",
                incremental_roas_high=f"incremental_roas + {margin_of_error}",
                channel_roas=f"{weighted_sum.format('incremental_roas')} / {weighted_sum.format(1)}",
                channel_std_error=f"sqrt(1 / {weighted_sum.format(1)})",
            ),
        )
    )


def _baseline_ratio_expr(amount_col: str, arm: str) -> str:
    arm_filter = f"FILTER (WHERE arm = '{arm}')"
    return f"try_divide(sum({amount_col}) {arm_filter}, sum(baseline) {arm_filter})"


def _compute_market_means(
    tests: DataFrame, markets: DataFrame, market_days: DataFrame
) -> DataFrame:
    """Average each enrolled market over its reported days, so missing days do not count as zero."""
    enrolled_markets = lookup(markets, tests, "test_id", "inner")
    reports = market_days.dropna().distinct()
    test_period_filter = "FILTER (WHERE activity_date BETWEEN starts_on AND ends_on)"
    means = (
        lookup(reports, enrolled_markets, "market_id", "inner")
        .groupBy("market_id")
        .agg(
            *named_columns(
                baseline="avg(double(net_revenue)) FILTER (WHERE activity_date < starts_on)",
                revenue=f"avg(double(net_revenue)) {test_period_filter}",
                spend=f"avg(double(spend)) {test_period_filter}",
            )
        )
    )
    is_usable = f"arm IN {_ARMS} AND baseline IS NOT NULL AND revenue IS NOT NULL"
    return enrolled_markets.join(means, "market_id", "left").selectExpr(
        "test_id", f"IF({is_usable}, arm, NULL) AS arm", "baseline", "revenue", "spend"
    )
