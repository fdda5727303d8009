WITH events AS (
    SELECT order_date AS day, net_revenue, cm2, quantity, units_returned FROM fct_order_lines
    UNION ALL BY NAME
    SELECT spend_date AS day, spend FROM fct_ad_spend WHERE spend_date IS NOT NULL
), sums AS (
    SELECT grain, date_trunc(grain, day)::DATE AS period_start,
           ifnull(sum(COLUMNS(['net_revenue', 'cm2', 'quantity', 'units_returned', 'spend'])), 0)
    FROM (SELECT *, unnest(['month', 'year']) AS grain FROM events)
    GROUP BY 1, 2
), periods AS (
    SELECT grain, period_start, net_revenue, cm2 - spend AS cm3,
           {{ratio: cm2; net_revenue}} AS cm2_margin, {{ratio: cm3; net_revenue}} AS cm3_margin,
           {{ratio: units_returned; quantity}} AS unit_return_rate
    FROM sums
)
SELECT p.*, ly.net_revenue AS net_revenue_ly, ly.cm3 AS cm3_ly, ly.cm2_margin AS cm2_margin_ly,
       ly.cm3_margin AS cm3_margin_ly, ly.unit_return_rate AS unit_return_rate_ly,
       {{ratio: p.net_revenue - ly.net_revenue; ly.net_revenue}} AS net_revenue_yoy,
       p.cm3_margin - ly.cm3_margin AS cm3_margin_change
FROM periods p
LEFT JOIN periods ly ON ly.grain = p.grain AND ly.period_start = p.period_start - INTERVAL 1 YEAR
