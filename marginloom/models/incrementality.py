"""Incremental revenue from each channel's advertising, compared with platform-reported revenue.

Seasonality drives both spend and sales, so their raw ratio is confounded. This model regresses
daily revenue on spend with month fixed effects, controlling for demand in other channels,
promotions and weekends. The spend coefficient is the marginal revenue per dollar.

The estimate is observational. It is biased upward if daily budgets track the channel's own demand,
and it excludes later orders from acquired customers. Confirm large budget changes with a holdout
test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginloom.costing.promotions import tag_promotions
from marginloom.functions.dates import month_start
from marginloom.functions.expressions import is_in, named_columns
from marginloom.functions.money import or_zero, ratio, total, total_or_zero, totals
from marginloom.operators.joins import merge_aggregates, filter_by_keys
from marginloom.operators.regression import fit_least_squares, t_critical_95
from marginloom.policy import Channels
from marginloom.sources.scratch import checkpoint

_CARRYOVER_DAYS = 3

_AMOUNTS = ("ad_spend", "claimed_revenue", "checkout_revenue", "cm2")

# Carryover is recent spend minus same-day spend, so the same-day spend coefficient captures the
# total effect of a dollar, both immediate and lagged.
_COVARIATES = {
    "other_demand": "other_revenue",
    "black_friday": "int(in_black_friday)",
    "clearance": "int(in_clearance)",
    "weekend": "int(weekday(day) >= 5)",
    "carryover": "recent_spend - ad_spend",
    "response": "ad_spend",
}


def aggregate_channel_days(
    fact: DataFrame, spend: DataFrame, promo_windows: DataFrame
) -> DataFrame:
    """Aggregate daily sales and spend for channels that report spend, including undated spend.

    ``fitted`` flags the dated rows between a channel's first and last spend, including days on
    which only other channels were active.
    """
    daily_sales = fact.groupBy(
        *named_columns(channel="acquisition_channel_key", day="order_date")
    ).agg(
        *named_columns(checkout_revenue=total("discounted_revenue"), cm2=total("cm2"))
    )
    daily_spend = spend.groupBy(
        *named_columns(channel="channel_key", day="spend_date")
    ).agg(
        *named_columns(
            ad_spend=total_or_zero("spend"),
            claimed_revenue=total("platform_reported_revenue"),
        )
    )
    activity = checkpoint(
        merge_aggregates(daily_sales, daily_spend, on=("channel", "day"))
    )
    shop_totals = activity.groupBy("day").agg(
        *named_columns(shop_revenue=total_or_zero("checkout_revenue"))
    )
    date_spine = (
        activity.filter("channel IS NOT NULL AND ad_spend > 0")
        .groupBy("channel")
        .agg(*named_columns(days="sequence(min(day), max(day))"))
        .selectExpr("channel", "explode(days) AS day")
        .join(shop_totals, "day")
    )
    paid_activity = filter_by_keys(
        activity, activity.filter("ad_spend IS NOT NULL").select("channel")
    )
    recent_spend = f"""sum(ad_spend) OVER (PARTITION BY channel ORDER BY unix_date(day)
        RANGE BETWEEN {_CARRYOVER_DAYS} PRECEDING AND 1 PRECEDING) / {_CARRYOVER_DAYS}"""
    channel_days = (
        merge_aggregates(paid_activity, date_spine, on=("channel", "day"))
        .select(
            "channel",
            "day",
            *named_columns(fitted="shop_revenue IS NOT NULL"),
            *named_columns(**{amount: or_zero(amount) for amount in _AMOUNTS}),
            *named_columns(
                other_revenue=f"shop_revenue - {or_zero('checkout_revenue')}"
            ),
        )
        .select("*", *named_columns(recent_spend=or_zero(recent_spend)))
    )
    return tag_promotions(channel_days, promo_windows, "day")


def estimate_spend_incrementality(
    channel_days: DataFrame, channels: Channels
) -> DataFrame:
    """Compute platform-reported, attributed and incremental ROAS per channel, with budget advice.

    The advice is ``increase`` or ``reduce`` only when the entire 95% confidence interval is above
    or below ``breakeven_roas``, the checkout revenue needed to recover a dollar of spend in cm2.
    Commission and flat-fee channels get no estimate, since their spend does not drive sales.

    Totals cover all of a channel's rows; the ``unfitted`` columns report amounts excluded from the
    regression. Otherwise the estimate is null only if it is not identifiable; small samples give a
    wide interval.
    """
    channel_days = checkpoint(channel_days)
    month_window = f"OVER (PARTITION BY channel, {month_start('day')})"
    terms = {"revenue": "checkout_revenue", **_COVARIATES}
    demeaned = channel_days.filter("fitted").select(
        "channel",
        *named_columns(
            **{
                name: f"{term} - avg({term}) {month_window}"
                for name, term in terms.items()
            }
        ),
    )
    fits = fit_least_squares(
        demeaned, "channel", "revenue", {name: name for name in _COVARIATES}
    )
    channel_totals = channel_days.groupBy("channel").agg(
        *totals(*_AMOUNTS),
        *named_columns(
            spend_days="count_if(ad_spend > 0 AND day IS NOT NULL)",
            months=f"size(collect_set(IF(fitted, {month_start('day')}, NULL)))",
            unfitted_spend=total("IF(fitted, 0, ad_spend)"),
            unfitted_revenue=total("IF(fitted, 0, checkout_revenue)"),
        ),
    )
    is_contracted = (
        f"({is_in('channel', [channels.affiliate, *channels.monthly_fees])} IS TRUE)"
    )
    # Demeaning uses one degree of freedom per month, which the regression does not account for.
    residual_dof = (
        f"(observations - size(array_compact(array({', '.join(_COVARIATES)}))))"
    )
    adjusted_dof = f"double({residual_dof} - months)"
    is_estimable = f"NOT {is_contracted} AND {adjusted_dof} > 0"
    margin_of_error = f"{t_critical_95(adjusted_dof)} * response_std_error * sqrt({residual_dof} / {adjusted_dof})"
    estimates = merge_aggregates(channel_totals, fits, on=["channel"]).select(
        "channel",
        "spend_days",
        "ad_spend",
        "checkout_revenue",
        "unfitted_spend",
        "unfitted_revenue",
        *named_columns(
            platform_roas=ratio("claimed_revenue", "ad_spend"),
            attributed_roas=ratio("checkout_revenue", "ad_spend"),
            breakeven_roas=f"IF(cm2 > 0, {ratio('checkout_revenue', 'cm2')}, NULL)",
            incremental_roas=f"IF({is_estimable}, response, NULL)",
            incremental_roas_low=f"IF({is_estimable}, response - {margin_of_error}, NULL)",
            incremental_roas_high=f"IF({is_estimable}, response + {margin_of_error}, NULL)",
        ),
    )
    return estimates.select(
        "*",
        *named_columns(
            incremental_revenue="incremental_roas * ad_spend",
            share_of_claim="try_divide(incremental_roas, platform_roas)",
            advice=f"""CASE WHEN {is_contracted} THEN 'paid_by_agreement'
                WHEN incremental_roas_low IS NULL THEN 'too_little_data'
                WHEN incremental_roas_low > breakeven_roas THEN 'increase'
                WHEN breakeven_roas IS NULL OR incremental_roas_high < breakeven_roas THEN 'reduce'
                ELSE 'test_first' END""",
        ),
    )
