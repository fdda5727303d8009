WITH grid AS (
    SELECT channel, unnest((SELECT list(date_day) FROM dim_date)) AS date_day
    FROM (SELECT DISTINCT acquisition_channel_key AS channel FROM fct_order_lines)
), days AS (
    SELECT date_day, channel, ifnull(sum(net_revenue), 0) AS net_revenue, ifnull(sum(cm2), 0) AS cm2
    FROM grid LEFT JOIN fct_order_lines
        ON order_date = date_day AND acquisition_channel_key IS NOT DISTINCT FROM channel
    GROUP BY ALL
)
SELECT *, sum(net_revenue) OVER so_far AS net_revenue_ytd, sum(cm2) OVER so_far AS cm2_ytd
FROM days
WINDOW so_far AS (PARTITION BY channel, year(date_day) ORDER BY date_day)
