-- Adding zero times the charge keeps an unknown charge null.
SELECT basket_line_id, basket_id,
       ifnull({{quotient: shipping_revenue * l.discounted_revenue; b.discounted_revenue; 2}}, 0)
           AS shipping_revenue_alloc,
       ifnull({{quotient: shipping_cost * billable_weight_lbs * quantity; weight_lbs; 2}}, 0)
           + 0 * shipping_cost AS shipping_cost_alloc,
       ifnull({{quotient: payment_fee * l.discounted_revenue; b.discounted_revenue; 2}}, 0)
           AS payment_fee_alloc,
       ifnull({{quotient: pick_pack_cost * quantity; units; 2}}, 0) AS pick_pack_alloc
FROM price_basket_lines l JOIN basket_charges b USING (basket_id)
