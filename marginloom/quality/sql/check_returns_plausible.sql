SELECT 'more_than_sold' AS violation, order_line_key, NULL::TEXT AS return_id, quantity,
       units_returned
FROM fct_order_lines WHERE units_returned > quantity
UNION ALL BY NAME
SELECT CASE sign(days_to_return) WHEN -1 THEN 'before_sale' ELSE 'after_window' END AS violation,
       order_line_key, return_id, quantity_returned AS units_returned, days_to_return
FROM fct_returns WHERE abs(days_to_return - 30) > 30
