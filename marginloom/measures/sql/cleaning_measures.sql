SELECT ['cal_year,category', 'cal_year', 'category', 'total'][grouping(cal_year, category) + 1]
           AS grain,
       cal_year, category, count(*) AS line_count,
       count(*) FILTER (unit_cost_is_imputed) AS imputed_cost_lines,
       count(*) FILTER (price_was_corrected) AS corrected_price_lines,
       sum(cogs) AS cogs, sum(if(unit_cost_is_imputed, cogs, 0)) AS imputed_cogs,
       {{ratio: imputed_cogs; sum(cogs)}} AS imputed_cogs_share
FROM (SELECT *, year(order_date) AS cal_year FROM fct_order_lines)
GROUP BY CUBE (cal_year, category)
HAVING count(*) > 0
