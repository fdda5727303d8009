WITH grains(grain, has_spend) AS (
    VALUES ('total', true), ('year', true), ('year_channel', true),
           ('year_category', false), ('year_state', false), ('year_channel_category', false)
), events AS (
    SELECT order_date AS day, acquisition_channel_key AS channel, category, geography_key,
           net_revenue, cm2, if(is_first_order, customer_key, NULL) AS newcomer, true AS is_sale
    FROM fct_order_lines
    UNION ALL BY NAME
    SELECT spend_date AS day, channel_key AS channel, spend, platform_reported_revenue
    FROM fct_ad_spend
), sums AS (
    SELECT grain,
           if(grain LIKE 'year%', year(day), NULL) AS cal_year,
           if(grain LIKE '%channel%', channel, NULL) AS channel,
           if(grain LIKE '%category', category, NULL) AS category,
           if(grain LIKE '%state', geography_key, NULL) AS state_code,
           ifnull(sum(net_revenue), 0) AS net_revenue, ifnull(sum(cm2), 0) AS cm2,
           count(DISTINCT newcomer) AS new_customers,
           sum(ifnull(spend, 0)) FILTER (has_spend) AS ad_spend,
           sum(ifnull(platform_reported_revenue, 0)) FILTER (has_spend) AS platform_revenue
    FROM events JOIN grains ON is_sale OR has_spend
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *, cm2 - ad_spend AS cm3,
       {{ratio: cm3; net_revenue}} AS cm3_margin,
       {{ratio: net_revenue; ad_spend}} AS mer,
       {{ratio: platform_revenue; ad_spend}} AS platform_roas,
       {{ratio: cm3; ad_spend}} AS cm3_roas,
       {{ratio: ad_spend; new_customers}} AS ncac,
       {{ratio: platform_revenue; net_revenue}} - 1 AS overstatement
FROM sums
