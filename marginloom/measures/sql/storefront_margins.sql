SELECT year(order_date) AS cal_year, sales_channel, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_key) AS customers, sum(net_revenue) AS net_revenue, sum(cm2) AS cm2,
       {{ratio: sum(cm2); sum(net_revenue)}} AS cm2_margin,
       {{ratio: sum(discounted_revenue); count(DISTINCT order_id)}} AS aov,
       {{ratio: sum(units_returned); sum(quantity)}} AS unit_return_rate
FROM fct_order_lines
GROUP BY 1, 2
