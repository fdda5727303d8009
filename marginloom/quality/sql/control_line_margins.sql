WITH returned AS (
    SELECT order_line_key, sum(refund_amount) AS refund, sum(cogs_recovered) AS recovered,
           sum(return_shipping_cost) AS postage, sum(restock_labor_cost) AS labor
    FROM stage_returns GROUP BY 1
)
SELECT order_line_key, sku, year(order_date) AS order_year, quantity,
       line_net_revenue_source + line_discount_source AS gross_revenue,
       line_net_revenue_source AS discounted_revenue, ifnull(refund, 0) AS refund_amount,
       discounted_revenue - refund_amount AS net_revenue, line_cogs_source AS cogs,
       net_revenue - cogs + ifnull(recovered, 0) AS cm1,
       cm1 + shipping_revenue_alloc - shipping_cost_alloc - payment_fee_alloc - pick_pack_alloc
           - ifnull(postage, 0) - ifnull(labor, 0) AS cm2
FROM stage_order_lines LEFT JOIN returned USING (order_line_key)
WHERE NOT regexp_matches(order_id, '-R\d+$')
