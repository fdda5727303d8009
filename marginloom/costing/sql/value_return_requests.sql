SELECT DISTINCT request_id, basket_line_id, r.units,
       {{quotient: l.discounted_revenue * r.units; quantity::BIGINT; 2}} AS refund_amount,
       disposition IS NOT DISTINCT FROM 'restock' AS restocked,
       round(unit_cost * r.units * if(restocked, 1, 0.25), 2) AS cogs_recovered,
       6.50 + 1.05 * shipping_zone AS return_shipping_cost,
       3.00 AS restock_labor_cost
FROM return_requests r
JOIN price_basket_lines l USING (basket_line_id)
JOIN basket_charges USING (basket_id)
