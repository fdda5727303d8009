WITH events AS (
    SELECT order_date AS day, 1 AS submitted, order_net_revenue AS revenue FROM stage_orders
    UNION ALL BY NAME
    SELECT order_date AS day, 1 AS kept, was_duplicated, -order_net_revenue AS revenue
    FROM conform_orders
    UNION ALL BY NAME
    SELECT cohort_month AS day, customer_key AS false_repeater
    FROM first_orders JOIN stage_orders USING (customer_key)
    WHERE lifetime_orders = 1
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT date_trunc('month', day)::DATE AS month_start, count(submitted) AS submitted_rows,
       count(kept) AS kept_orders, count(*) FILTER (was_duplicated) AS duplicate_groups,
       ifnull(sum(revenue), 0) AS invented_revenue, count(false_repeater) AS false_repeat_customers
FROM events
GROUP BY 1
