WITH events AS (
    SELECT order_date AS date_day, net_revenue, cm2 FROM fct_order_lines
    UNION ALL BY NAME
    SELECT spend_date AS date_day, spend FROM fct_ad_spend
), sums AS (
    SELECT year(date_day) AS cal_year, month(date_day) >= 10 AS is_holiday_season,
           isodow(date_day) IN (5, 6, 7, 1)
           AND strftime(date_day - ((isodow(date_day) + 3) % 7)::INT, '%m-%d')
               BETWEEN '11-22' AND '11-28' AS is_bfcm,
           ifnull(sum(net_revenue), 0) AS net_revenue, ifnull(sum(cm2), 0) AS cm2,
           ifnull(sum(spend), 0) AS ad_spend
    FROM events
    GROUP BY 1, 2, 3
)
SELECT *, cm2 - ad_spend AS cm3, {{ratio: cm3; net_revenue}} AS cm3_margin,
       {{ratio: net_revenue; ad_spend}} AS mer
FROM sums
