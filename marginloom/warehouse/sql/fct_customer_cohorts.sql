WITH members AS (
    SELECT customer_key, cohort_month, acquisition_channel_key,
           count(*) OVER (PARTITION BY cohort_month, acquisition_channel_key) AS cohort_customers
    FROM dim_customer
    WHERE cohort_month IS NOT NULL AND acquisition_channel_key IS NOT NULL
), cells AS (
    SELECT cohort_month, m.acquisition_channel_key,
           date_diff('month', cohort_month, order_date)::INT AS months_since_first,
           cohort_customers,
           count(DISTINCT customer_key) AS active_customers,
           count(DISTINCT (customer_key, order_id)) AS orders,
           sum(net_revenue) AS net_revenue, sum(cm2) AS cm2
    FROM fct_order_lines JOIN members m USING (customer_key)
    GROUP BY ALL
)
SELECT *,
       {{quotient: active_customers; cohort_customers; 4}} AS retention_rate,
       {{quotient: cm2; cohort_customers; 2}} AS cm2_per_cohort_customer,
       cohort_month + to_months(months_since_first) <= DATE '2025-12-31' AS is_complete_window
FROM cells
WHERE months_since_first BETWEEN 0 AND 23
