SELECT order_id, o.customer_key, o.order_date, o.acquisition_channel AS channel, o.shipping_zone,
       count(*) AS line_count,
       sum(COLUMNS(['gross_revenue', 'discount', 'discounted_revenue', 'net_revenue', 'cm2'])),
       {{ratio: 100 * sum(discount); 100 * sum(gross_revenue)}} AS discount_depth
FROM fct_order_lines JOIN conform_orders o USING (order_id)
GROUP BY 1, 2, 3, 4, 5
