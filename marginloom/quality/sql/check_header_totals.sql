SELECT order_id, order_net_revenue AS header_net_revenue,
       sum(if(order_line_key IS NULL, 0, discounted_revenue)) AS lines_net_revenue,
       count(order_line_key) AS line_count,
       abs(order_net_revenue - lines_net_revenue) AS variance
FROM conform_orders LEFT JOIN fct_order_lines USING (order_id)
GROUP BY order_id, order_net_revenue
HAVING 100 * variance > line_count
