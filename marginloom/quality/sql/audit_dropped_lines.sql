SELECT order_line_key, order_id, sku, line_net_revenue_source,
       CASE WHEN order_id NOT IN (SELECT order_id FROM raw_orders) THEN 'no_header'
            WHEN order_id NOT IN (SELECT order_id FROM conform_orders) THEN 'duplicate_order'
            WHEN order_id IN (SELECT order_id FROM conform_orders WHERE order_date IS NULL)
                THEN 'undated_order'
            WHEN sku IN (SELECT sku FROM dim_product) THEN 'no_cost_version'
            ELSE 'unknown_sku' END AS drop_reason
FROM stage_order_lines ANTI JOIN enrich_order_lines USING (order_line_key)
