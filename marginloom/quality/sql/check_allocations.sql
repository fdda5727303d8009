WITH charges AS (
    SELECT order_id, count(*) AS line_count,
           unnest(['shipping_revenue', 'shipping_cost', 'payment_fee', 'pick_pack_cost']) AS charge,
           unnest([min(o.shipping_revenue), min(o.shipping_cost), min(o.payment_fee),
                   min(o.pick_pack_cost)]) AS charged,
           unnest([sum(l.shipping_revenue), sum(l.shipping_cost), sum(l.payment_fee),
                   sum(l.pick_pack_cost)]) AS spread
    FROM fct_order_lines l JOIN conform_orders o USING (order_id)
    GROUP BY order_id
)
SELECT order_id, line_count, charge, charged, ifnull(spread, 0) AS allocated,
       charged - allocated AS unallocated
FROM charges
WHERE 100 * abs(unallocated) > line_count
