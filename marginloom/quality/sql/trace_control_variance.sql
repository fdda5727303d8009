SELECT order_line_key,
       CASE WHEN f.order_line_key IS NULL THEN drop_reason
            WHEN c.order_line_key IS NULL THEN 'only_in_warehouse'
            WHEN f.cm2 + c.cm2 IS NULL THEN 'unknown_amount'
            WHEN f.net_revenue != c.net_revenue THEN 'revenue'
            WHEN f.cogs != c.cogs AND unit_cost_is_imputed THEN 'imputed_cost'
            WHEN f.cogs != c.cogs THEN 'source_cost'
            ELSE 'other_year' END AS cause,
       order_year AS control_year, year(order_date) AS fact_year,
       ifnull(f.net_revenue, 0) - ifnull(c.net_revenue, 0) AS net_revenue_gap,
       ifnull(f.cogs, 0) - ifnull(c.cogs, 0) AS cogs_gap,
       ifnull(f.cm2, 0) - ifnull(c.cm2, 0) AS cm2_gap
FROM fct_order_lines f FULL JOIN control_line_margins c USING (order_line_key)
LEFT JOIN audit_dropped_lines USING (order_line_key)
WHERE (f.order_line_key, year(order_date), f.net_revenue, f.cogs, f.cm2)
      IS DISTINCT FROM (c.order_line_key, order_year, c.net_revenue, c.cogs, c.cm2)
