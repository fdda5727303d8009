SELECT {{date: spend_date}} AS spend_date, channel AS channel_key, campaign_id, campaign_objective,
       {{decimal: spend; 12}} AS spend,
       {{whole: impressions; BIGINT}} AS impressions,
       {{whole: click_count; INT}} AS click_count,
       {{whole: platform_reported_conversions; INT}} AS platform_reported_conversions,
       {{decimal: platform_reported_revenue; 14}} AS platform_reported_revenue
FROM raw_ad_spend
