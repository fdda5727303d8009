WITH worst AS (
    SELECT DISTINCT sku, 'worst' AS label FROM sku_profitability WHERE sort_order <= 2
), sold AS (
    SELECT ifnull(label, 'rest') AS segment, sum(quantity)::BIGINT AS units,
           sum(units_returned)::BIGINT AS units_returned, sum(net_revenue) AS net_revenue,
           sum(cm1) AS cm1, sum(cm2) AS cm2,
           sum(refund_amount - cogs_recovered + return_shipping_cost + restock_labor_cost) AS impact
    FROM fct_order_lines LEFT JOIN worst USING (sku)
    WHERE year(order_date) = 2025
    GROUP BY 1
), complaints AS (
    SELECT ifnull(label, 'rest') AS segment, count(*) AS records,
           count(*) FILTER (return_reason LIKE 'size%') AS on_size
    FROM fct_returns LEFT JOIN worst USING (sku)
    WHERE sku IS NOT NULL
    GROUP BY 1
)
SELECT segment, units, units_returned, net_revenue, cm1, cm2,
       {{quotient: units_returned; units; 4}} AS return_rate,
       {{quotient: cm2; net_revenue; 4}} AS cm2_margin,
       {{quotient: cm2; units; 2}} AS cm2_per_unit,
       {{quotient: impact; units_returned; 2}} AS cost_per_return,
       {{quotient: 100 * on_size; records; 1}} AS size_share_pct
FROM (VALUES ('worst'), ('rest')) segments(segment)
LEFT JOIN sold USING (segment)
LEFT JOIN complaints USING (segment)
