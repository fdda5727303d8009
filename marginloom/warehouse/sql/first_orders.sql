SELECT customer_key,
       order_id AS first_order_id,
       order_date AS first_order_date,
       date_trunc('month', order_date)::DATE AS cohort_month,
       acquisition_channel,
       state_code AS first_order_state_code,
       count(*) OVER (PARTITION BY customer_key) AS lifetime_orders
FROM conform_orders
WHERE customer_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY order_date NULLS LAST, order_id) = 1
