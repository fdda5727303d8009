WITH flagged AS (
    SELECT *, sum(cm1) OVER item > 0 AND sum(cm2) OVER item < 0 AS inverted
    FROM fct_order_lines
    WINDOW item AS (PARTITION BY category, sku)
)
SELECT ['sku', 'category', NULL, 'total'][grouping(category, sku) + 1] AS grain, category, sku,
       sum(quantity)::BIGINT AS units, sum(cm1) AS cm1, sum(cm2) AS cm2,
       {{ratio: sum(units_returned); sum(quantity)}} AS unit_return_rate,
       {{ratio: sum(cm1); sum(net_revenue)}} AS cm1_margin,
       {{ratio: sum(cm2); sum(net_revenue)}} AS cm2_margin,
       {{ratio: sum(refund_amount - cogs_recovered + return_shipping_cost + restock_labor_cost);
                sum(units_returned)}} AS cost_per_return,
       CASE WHEN cm2_margin >= 0.25 THEN '#1E8449' WHEN cm2_margin >= 0.10 THEN '#7F8C8D'
            WHEN cm2_margin < 0 THEN '#C0392B' ELSE '#E67E22' END AS cm2_color,
       ifnull(sum(cm1) > 0 AND sum(cm2) < 0, false) AS margin_inverted,
       count(DISTINCT (category, sku)) FILTER (inverted) AS inverted_skus
FROM flagged
GROUP BY ROLLUP (category, sku)
HAVING count(*) > 0
