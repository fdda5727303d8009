WITH booked AS (
    SELECT DISTINCT * FROM stage_orders WHERE NOT regexp_matches(order_id, '-R\d+$')
), goods AS (
    SELECT order_id, sum(line_cogs_source) AS cost FROM stage_order_lines GROUP BY 1
), returned AS (
    SELECT order_id, sum(refund_amount) AS refund, sum(cogs_recovered) AS recovered,
           sum(return_shipping_cost) AS postage, sum(restock_labor_cost) AS labor
    FROM stage_returns GROUP BY 1
)
SELECT order_id, customer_key, acquisition_channel AS channel, year(order_date) AS order_year,
       ifnull(order_net_revenue, 0) AS discounted_revenue, ifnull(refund, 0) AS refund_amount,
       ifnull(cost, 0) AS cogs,
       discounted_revenue - refund_amount - cogs + ifnull(recovered, 0) AS cm1,
       list_sum([cm1, shipping_revenue, -shipping_cost, -payment_fee, -pick_pack_cost, -postage,
                 -labor]) AS cm2
FROM booked LEFT JOIN goods USING (order_id) LEFT JOIN returned USING (order_id)
