WITH events AS (
    SELECT order_date AS day, acquisition_channel_key, order_id, customer_key, net_revenue, cm1, cm2
    FROM fct_order_lines
    UNION ALL BY NAME
    SELECT spend_date AS day, channel_key AS acquisition_channel_key, spend AS ad_spend,
           platform_reported_revenue
    FROM fct_ad_spend
    UNION ALL BY NAME
    SELECT cohort_month AS day, acquisition_channel_key, customer_key AS newcomer
    FROM dim_customer
), months AS (
    SELECT date_trunc('month', day)::DATE AS month_start, acquisition_channel_key,
           count(DISTINCT order_id) AS orders, count(DISTINCT customer_key) AS active_customers,
           count(newcomer) AS new_customers,
           ifnull(sum(net_revenue), 0) AS net_revenue, ifnull(sum(cm1), 0) AS cm1,
           ifnull(sum(cm2), 0) AS cm2, ifnull(sum(ad_spend), 0) AS ad_spend,
           ifnull(sum(platform_reported_revenue), 0) AS claimed
    FROM events
    GROUP BY ALL
    HAVING count(*) > count(newcomer)
)
SELECT month_start, acquisition_channel_key, channel_type, is_paid_acquisition, orders,
       active_customers, new_customers, net_revenue, cm1, cm2, ad_spend, cm2 - ad_spend AS cm3,
       claimed AS platform_reported_revenue,
       if(ad_spend > 0, {{quotient: net_revenue; ad_spend; 3}}, NULL) AS mer,
       if(ad_spend > 0, {{quotient: claimed; ad_spend; 3}}, NULL) AS platform_roas,
       {{quotient: ad_spend; new_customers; 2}} AS ncac,
       if(net_revenue > 0, {{quotient: cm2 - ad_spend; net_revenue; 4}}, NULL) AS cm3_margin_pct
FROM months LEFT JOIN dim_channel ON channel_key = acquisition_channel_key
