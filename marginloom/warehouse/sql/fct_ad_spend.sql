SELECT md5(ifnull(spend_date::TEXT, '~') || '|' || ifnull(channel_key, '~') || '|'
           || ifnull(campaign_id, '~')) AS ad_spend_key,
       strftime(spend_date, '%Y%m%d')::INT AS date_key,
       *,
       if(impressions > 0, {{quotient: 1000 * spend; impressions; 2}}, NULL) AS cpm,
       if(click_count > 0, {{quotient: spend; click_count::BIGINT; 2}}, NULL) AS cpc,
       if(spend > 0, {{quotient: platform_reported_revenue; spend; 3}}, NULL) AS platform_roas
FROM stage_ad_spend
