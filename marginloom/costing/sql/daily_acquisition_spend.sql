WITH joined AS (
    SELECT reported_first_order_date AS activity_date, acquisition_channel AS channel, count(*) AS n
    FROM stage_customers GROUP BY ALL
), bought AS (
    SELECT order_date AS activity_date, acquisition_channel AS channel,
           sum(order_net_revenue) AS revenue
    FROM conform_orders GROUP BY ALL
)
SELECT activity_date, channel, ifnull(n, 0) AS new_customers,
       ifnull(revenue, 0) AS checkout_revenue,
       CASE WHEN channel = 'Affiliate' AND round(0.14 * revenue, 2) > 0
                THEN round(0.14 * revenue, 2)
            WHEN channel = 'Newsletter' THEN 47.70 END AS contract_spend
FROM joined FULL JOIN bought USING (activity_date, channel)
WHERE activity_date IS NOT NULL AND channel IS NOT NULL
