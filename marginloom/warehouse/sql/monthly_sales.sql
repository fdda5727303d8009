SELECT date_trunc('month', order_date)::DATE AS order_date, acquisition_channel_key,
       count(*) AS fact_rows,
       count(*) FILTER (unit_cost_is_imputed) AS imputed_cost_lines,
       count(*) FILTER (price_was_corrected) AS corrected_price_lines,
       sum(COLUMNS(['discounted_revenue', 'refund_amount', 'net_revenue', 'cm1', 'cm2']))
FROM fct_order_lines
GROUP BY 1, 2
