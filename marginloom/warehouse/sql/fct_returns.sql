SELECT return_id, order_line_key, order_id, sku,
       strftime(return_date, '%Y%m%d')::INT AS return_date_key,
       strftime(original_order_date, '%Y%m%d')::INT AS original_order_date_key,
       return_date, original_order_date,
       date_diff('day', original_order_date, return_date) AS days_to_return,
       line.* EXCLUDE (order_line_key),
       quantity_returned, refund_amount, cogs_recovered, return_shipping_cost, restock_labor_cost,
       return_reason, restocked, disposition,
       refund_amount - cogs_recovered + return_shipping_cost + restock_labor_cost
           AS return_margin_impact
FROM stage_returns
JOIN (SELECT order_line_key, product_key, category, geography_key, acquisition_channel_key
      FROM fct_order_lines) line USING (order_line_key)
