WITH days AS (
    SELECT DISTINCT year(order_date) AS order_year, state_code, state_name, nexus_threshold_usd,
           order_date,
           sum(discounted_revenue) OVER (state_year ORDER BY order_date) AS so_far,
           sum(discounted_revenue) OVER state_year AS whole_year
    FROM fct_order_lines JOIN dim_geography USING (geography_key)
    WHERE has_state_sales_tax
    WINDOW state_year AS (PARTITION BY state_code, year(order_date))
)
SELECT DISTINCT ON (order_year, state_code) order_year, state_code, state_name, nexus_threshold_usd,
       order_date AS crossed_on, whole_year AS discounted_revenue,
       whole_year - so_far AS revenue_after_crossing
FROM days
WHERE so_far > nexus_threshold_usd
ORDER BY order_date
