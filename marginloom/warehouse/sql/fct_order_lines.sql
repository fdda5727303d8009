WITH joined AS (
    SELECT l.*,
           r.return_records,
           coalesce(r.units_returned, 0) AS units_back,
           coalesce(r.refund_amount, 0) AS refund,
           coalesce(r.cogs_recovered, 0) AS recovered,
           coalesce(r.return_shipping_cost, 0) AS postage,
           coalesce(r.restock_labor_cost, 0) AS labor,
           f.first_order_id
    FROM enrich_order_lines l
    LEFT JOIN match_returns r USING (order_line_key)
    LEFT JOIN first_orders f USING (customer_key)
)
SELECT order_line_key, order_id, line_number, strftime(order_date, '%Y%m%d')::INT AS order_date_key,
       order_date, customer_key, product_key, sku, category, state_code AS geography_key,
       acquisition_channel AS acquisition_channel_key, sales_channel, shipping_zone, discount_code,
       quantity, units_back AS units_returned, billable_weight_lbs,
       line_gross_revenue AS gross_revenue, line_discount AS discount,
       line_net_revenue AS discounted_revenue, refund AS refund_amount,
       line_net_revenue - refund AS net_revenue, discount_rate,
       line_cogs AS cogs, recovered AS cogs_recovered,
       line_cogs - recovered AS cogs_net_of_recovery,
       shipping_revenue_alloc AS shipping_revenue, shipping_cost_alloc AS shipping_cost,
       payment_fee_alloc AS payment_fee, pick_pack_alloc AS pick_pack_cost,
       postage AS return_shipping_cost, labor AS restock_labor_cost,
       net_revenue - cogs_net_of_recovery AS cm1,
       cm1 + shipping_revenue - shipping_cost - payment_fee - pick_pack_cost - postage - labor
           AS cm2,
       return_records IS NOT NULL AS has_return,
       order_id IS NOT DISTINCT FROM first_order_id AS is_first_order,
       unit_cost_is_imputed, price_was_corrected
FROM joined
