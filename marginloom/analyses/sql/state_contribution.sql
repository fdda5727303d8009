SELECT year(order_date) AS order_year, state_code, state_name, count(DISTINCT order_id) AS orders,
       sum(discounted_revenue) AS discounted_revenue, sum(cm2) AS cm2,
       sum(cm2) / count(DISTINCT order_id) AS cm2_per_order, nexus_threshold_usd,
       ifnull(has_state_sales_tax AND sum(discounted_revenue) > nexus_threshold_usd, false)
           AS over_threshold
FROM fct_order_lines LEFT JOIN dim_geography USING (geography_key)
GROUP BY order_year, state_code, state_name, nexus_threshold_usd, has_state_sales_tax
