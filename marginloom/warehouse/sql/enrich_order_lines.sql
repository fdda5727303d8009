WITH bound AS (
    SELECT l.* EXCLUDE (order_date, product_key),
           o.order_date, o.state_code, o.acquisition_channel, o.sales_channel, o.shipping_zone,
           p.* EXCLUDE (sku),
           if(l.unit_price_gross_source > 3 * p.list_price, 10, 1) AS slip
    FROM stage_order_lines l
    JOIN conform_orders o USING (order_id)
    JOIN dim_product p ON p.sku = l.sku AND o.order_date BETWEEN p.valid_from AND p.valid_to
    QUALIFY row_number() OVER (PARTITION BY l.order_line_key
                               ORDER BY p.valid_from DESC, p.product_key DESC) = 1
), repaired AS (
    SELECT *, {{quotient: line_gross_revenue_source; slip; 2}} AS gross FROM bound
)
SELECT order_line_key, order_id, line_number, customer_key, order_date, state_code,
       acquisition_channel, sales_channel, shipping_zone, sku, product_key, product_name, category,
       list_price, unit_cost, unit_cost_is_imputed, quantity,
       {{quotient: unit_price_gross_source; slip; 2}} AS unit_price_gross,
       gross AS line_gross_revenue,
       line_discount_source AS line_discount,
       gross - line_discount_source AS line_net_revenue,
       unit_cost * quantity AS line_cogs,
       line_cogs_source,
       unit_cost * quantity - line_cogs_source AS cogs_variance,
       discount_code,
       if(gross > 0, {{quotient: line_discount_source; gross; 4}}, 0) AS discount_rate,
       billable_weight_lbs, shipping_revenue_alloc, shipping_cost_alloc, payment_fee_alloc,
       pick_pack_alloc,
       slip > 1 AS price_was_corrected
FROM repaired
