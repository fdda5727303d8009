SELECT order_id, customer_key, order_date,
       customer_key IS NOT NULL
           AND row_number() OVER (PARTITION BY customer_key ORDER BY order_date, order_id) = 1
           AS is_first_order
FROM conform_orders
WHERE order_date <= DATE '2025-12-31'
