WITH campaigns AS (
    SELECT channel_key AS channel, campaign_id, min(spend_date) AS first_day,
           max(spend_date) AS last_day, sum(spend) AS ad_spend,
           sum(platform_reported_revenue) AS claimed_revenue, sum(impressions) AS views,
           sum(click_count) AS clicks, sum(platform_reported_conversions) AS conversions
    FROM fct_ad_spend
    GROUP BY ALL
), rated AS (
    SELECT * EXCLUDE (views, clicks, conversions),
           if(views > 0, {{quotient: 1000 * ad_spend; views; 2}}, NULL) AS cpm,
           if(clicks > 0, {{quotient: ad_spend; clicks; 2}}, NULL) AS cpc,
           if(conversions > 0, {{quotient: ad_spend; conversions; 2}}, NULL) AS cost_per_conversion,
           if(ad_spend > 0, claimed_revenue / ad_spend, NULL) AS platform_roas
    FROM campaigns
)
SELECT *, if(sum(ad_spend) OVER peers > 0,
             {{ratio: platform_roas * sum(ad_spend) OVER peers; sum(claimed_revenue) OVER peers}},
             NULL) AS roas_vs_channel
FROM rated
WINDOW peers AS (PARTITION BY channel)
