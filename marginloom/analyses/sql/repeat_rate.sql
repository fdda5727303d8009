WITH outcomes AS (
    SELECT *, EXISTS (SELECT 1 FROM conform_orders o
                      WHERE o.customer_key = f.customer_key AND order_id <> first_order_id
                        AND order_date - first_order_date BETWEEN 0 AND 365) AS repeated
    FROM first_orders f
    WHERE year(first_order_date) <= 2024
)
SELECT cohort_month, acquisition_channel AS channel, count(*) AS customers,
       count(*) FILTER (repeated) AS repeat_customers, avg(repeated::INT) AS repeat_rate
FROM outcomes
GROUP BY 1, 2
