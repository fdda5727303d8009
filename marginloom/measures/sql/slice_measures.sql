WITH described AS (
    SELECT f.*, g.shipping_zone_band = 'Far (Z6-Z8)' AND c.is_repeat_customer AS far_repeat
    FROM fct_order_lines f
    LEFT JOIN dim_geography g USING (geography_key) LEFT JOIN dim_customer c USING (customer_key)
), events AS (
    SELECT order_date AS day, acquisition_channel_key AS channel, category, geography_key,
           far_repeat, order_id, net_revenue, cm2, refund_amount AS refunds
    FROM described
    UNION ALL BY NAME
    SELECT return_date AS day, d.acquisition_channel_key AS channel, d.category, d.geography_key,
           far_repeat, r.refund_amount AS cash_refunds
    FROM fct_returns r JOIN described d USING (order_line_key)
    UNION ALL BY NAME
    SELECT spend_date AS day, channel_key AS channel, spend, true AS is_spend FROM fct_ad_spend
), requested AS (
    SELECT 'channel' AS request, 'month' AS period, channel AS member, * FROM events
    UNION ALL SELECT 'category', 'month', category, * FROM events WHERE is_spend IS NULL
    UNION ALL SELECT 'state', 'month', geography_key, * FROM events WHERE is_spend IS NULL
    UNION ALL SELECT 'far_repeat', 'year', category, * FROM events WHERE far_repeat
    UNION ALL SELECT 'holiday', 'year', channel, * FROM events
              WHERE month(day) >= 10 AND ifnull(channel = 'Affiliate', true)
), sums AS (
    SELECT request, date_trunc(period, day)::DATE AS period_start, member,
           count(DISTINCT order_id) AS orders,
           ifnull(sum(COLUMNS(['net_revenue', 'cm2', 'refunds', 'cash_refunds'])), 0),
           if(request IN ('channel', 'holiday'), ifnull(sum(spend), 0), NULL) AS ad_spend
    FROM requested
    GROUP BY 1, 2, 3
)
SELECT *, cm2 - ad_spend AS cm3 FROM sums
