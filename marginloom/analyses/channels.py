"""Compare platform-reported ad performance with booked results for each channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from marginloom.functions.dates import in_year
from marginloom.functions.expressions import named_columns
from marginloom.functions.money import (
    if_positive,
    money,
    or_zero,
    decimal_divide,
    ratio,
    total,
    total_or_zero,
    totals,
)
from marginloom.operators.joins import merge_aggregates, lookup
from marginloom.operators.ranking import add_row_number_single_partition


def channel_scorecard(
    channel_monthly: DataFrame, fact: DataFrame, year: int
) -> DataFrame:
    """Compute platform, true and contribution ROAS per channel, highest platform ROAS first.

    Platforms report revenue at checkout, so ``overattribution`` is measured against checkout
    revenue. Using net revenue would also count returns as overattribution.
    """
    by_channel = named_columns(channel="acquisition_channel_key")
    channel_totals = (
        channel_monthly.filter(in_year("month_start", year))
        .groupBy(*by_channel, "channel_type", "is_paid_acquisition")
        .agg(
            *totals(
                "net_revenue", "ad_spend", "cm2", "cm3", "platform_reported_revenue"
            ),
            *named_columns(new_customers="sum(new_customers)"),
        )
    )
    checkout_revenue = (
        fact.filter(in_year("order_date", year))
        .groupBy(*by_channel)
        .agg(*totals("discounted_revenue"))
    )
    overattribution = decimal_divide(
        "nullif(platform_roas, 0) - checkout_roas", "checkout_roas", 4
    )
    scorecard = merge_aggregates(
        channel_totals, checkout_revenue, on=["channel"]
    ).select(
        "channel",
        "channel_type",
        "is_paid_acquisition",
        "net_revenue",
        *named_columns(checkout_revenue=or_zero("discounted_revenue")),
        "ad_spend",
        "cm2",
        "cm3",
        "new_customers",
        *named_columns(
            cm3_margin=decimal_divide("cm3", "net_revenue", 4),
            ncac=decimal_divide("ad_spend", "new_customers", 2),
            platform_roas=decimal_divide("platform_reported_revenue", "ad_spend", 2),
            true_roas=decimal_divide("net_revenue", "ad_spend", 2),
            cm3_roas=decimal_divide("cm3", "ad_spend", 2),
            checkout_roas=decimal_divide(or_zero("discounted_revenue"), "ad_spend", 2),
        ),
    )
    return add_row_number_single_partition(
        scorecard.select("*", *named_columns(overattribution=overattribution)),
        [desc_nulls_last("platform_roas"), asc_nulls_last("channel")],
    )


def channel_rank_inversion(
    fact: DataFrame, spend: DataFrame, channels: DataFrame
) -> DataFrame:
    """Rank paid acquisition channels by platform ROAS and by cm3 share of checkout revenue."""
    channel_sales = fact.groupBy(*named_columns(channel="acquisition_channel_key")).agg(
        *named_columns(
            checkout_revenue=total_or_zero("discounted_revenue"),
            cm2=total_or_zero("cm2"),
        )
    )
    channel_spend = spend.groupBy(*named_columns(channel="channel_key")).agg(
        *named_columns(
            spend=total("spend"), claimed=total_or_zero("platform_reported_revenue")
        )
    )
    paid_flags = channels.selectExpr("channel_key AS channel", "is_paid_acquisition")
    cm3 = money(f"cm2 - {or_zero('spend')}")
    return (
        merge_aggregates(channel_sales, channel_spend, paid_flags, on=["channel"])
        .filter("is_paid_acquisition AND checkout_revenue IS NOT NULL")
        .select(
            "channel",
            "checkout_revenue",
            *named_columns(
                ad_spend=or_zero("spend"),
                cm3=cm3,
                platform_roas=ratio("claimed", "spend"),
                cm3_share=ratio(cm3, "checkout_revenue"),
            ),
        )
        .select(
            "*",
            *named_columns(
                roas_rank=_average_rank("platform_roas"),
                cm3_rank=_average_rank("cm3_share"),
            ),
        )
    )


def compute_campaign_efficiency(spend: DataFrame) -> DataFrame:
    """Compute each campaign's unit costs and its platform ROAS relative to its channel's.

    Attribution rules differ by platform, so each campaign is benchmarked against its own channel.
    """
    # Wrap the join key in a struct to make the join null-safe.
    spend = spend.select("*", *named_columns(peers="struct(channel_key)"))
    platform_roas = ratio("sum(platform_reported_revenue)", if_positive("sum(spend)"))
    campaigns = spend.groupBy("peers", "campaign_id").agg(
        *named_columns(
            first_day="min(spend_date)",
            last_day="max(spend_date)",
            ad_spend=total("spend"),
            claimed_revenue=total("platform_reported_revenue"),
            cpm=decimal_divide("1000 * sum(spend)", if_positive("sum(impressions)"), 2),
            cpc=decimal_divide("sum(spend)", if_positive("sum(click_count)"), 2),
            cost_per_conversion=decimal_divide(
                "sum(spend)", if_positive("sum(platform_reported_conversions)"), 2
            ),
            platform_roas=platform_roas,
        )
    )
    channels = spend.groupBy("peers").agg(*named_columns(channel_roas=platform_roas))
    return lookup(campaigns, channels, "peers").selectExpr(
        "peers.channel_key AS channel",
        "* EXCEPT (peers, channel_roas)",
        "try_divide(platform_roas, channel_roas) AS roas_vs_channel",
    )


def _average_rank(column: str) -> str:
    """Build a descending rank expression. Ties get their average rank; nulls are unranked."""
    window = f"OVER (ORDER BY {column} DESC NULLS LAST)"
    return f"IF({column} IS NULL, NULL, (rank() {window} + count(*) {window}) / 2)"
