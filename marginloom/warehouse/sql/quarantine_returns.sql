SELECT return_id, order_line_key, order_id, sku, return_date, original_order_date,
       quantity_returned, refund_amount, return_shipping_cost, return_reason,
       if(order_line_key IS NULL, 'missing_foreign_key', 'foreign_key_not_found') AS orphan_reason
FROM stage_returns ANTI JOIN enrich_order_lines USING (order_line_key)
