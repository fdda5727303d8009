WITH latest AS (
    SELECT DISTINCT ON (sku) sku, unit_cost AS latest_cost
    FROM dim_product
    ORDER BY valid_from DESC NULLS LAST, product_key DESC
)
SELECT date_trunc('month', order_date)::DATE AS month_start, category, count(*) AS line_count,
       count(*) FILTER (unit_cost_is_imputed) AS imputed_lines,
       count(*) FILTER (cogs_variance <> 0) AS differing_lines,
       sum(COLUMNS(['line_cogs', 'line_cogs_source', 'cogs_variance'])),
       sum(quantity * latest_cost) AS cogs_at_latest_cost
FROM enrich_order_lines JOIN latest USING (sku)
GROUP BY 1, 2
