SELECT order_line_key, count(*) AS return_records, sum(quantity_returned)::BIGINT AS units_returned,
       sum(refund_amount) AS refund_amount, sum(cogs_recovered) AS cogs_recovered,
       sum(COLUMNS('_cost$')),
       min(return_date) AS first_return_date, max(return_date) AS last_return_date,
       min(original_order_date) AS original_order_date, max(restocked) AS any_restocked
FROM stage_returns SEMI JOIN enrich_order_lines USING (order_line_key)
GROUP BY order_line_key
