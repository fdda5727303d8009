SELECT order_line_key,
       order_id,
       {{whole: line_number; INT}} AS line_number,
       customer_key,
       {{date: order_date}} AS order_date,
       sku,
       product_key,
       product_name AS product_name_source,
       category AS category_source,
       {{whole: quantity; INT}} AS quantity,
       {{decimal: unit_price_gross; 12}} AS unit_price_gross_source,
       {{decimal: unit_cost; 10}} AS unit_cost_source,
       {{decimal: line_gross_revenue; 12}} AS line_gross_revenue_source,
       {{decimal: line_discount; 12}} AS line_discount_source,
       {{decimal: line_net_revenue; 12}} AS line_net_revenue_source,
       {{decimal: line_cogs; 12}} AS line_cogs_source,
       nullif(discount_code, '') AS discount_code,
       {{decimal: billable_weight_lbs; 8}} AS billable_weight_lbs,
       {{decimal: shipping_revenue_alloc; 10}} AS shipping_revenue_alloc,
       {{decimal: shipping_cost_alloc; 10}} AS shipping_cost_alloc,
       {{decimal: payment_fee_alloc; 10}} AS payment_fee_alloc,
       {{decimal: pick_pack_alloc; 10}} AS pick_pack_alloc
FROM raw_order_lines
