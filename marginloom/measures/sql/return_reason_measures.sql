WITH records AS (
    SELECT year(order_date) AS cal_year, r.acquisition_channel_key AS channel, r.category,
           return_margin_impact AS impact,
           ifnull(return_reason IN ('size_too_small', 'size_too_large'), false) AS on_size
    FROM fct_returns r JOIN fct_order_lines USING (order_line_key)
)
SELECT ifnull(nullif(concat_ws(',', if(grouping(cal_year) = 0, 'cal_year', NULL),
                                    if(grouping(channel) = 0, 'channel', NULL),
                                    if(grouping(category) = 0, 'category', NULL)),
                     ''), 'total') AS grain,
       cal_year, channel, category,
       count(*) AS return_records, count(*) FILTER (on_size) AS size_records,
       sum(impact) AS margin_impact, sum(if(on_size, impact, 0)) AS size_margin_impact,
       avg(on_size::INT) AS size_reason_share
FROM records
GROUP BY CUBE (cal_year, channel, category)
HAVING count(*) > 0
