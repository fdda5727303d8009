WITH sizes(table_name, row_count, filled, total) AS (
    SELECT 'conform_orders', count(*), [UNPACK(count(COLUMNS(*)))], sum(order_net_revenue)
    FROM conform_orders
    UNION ALL
    SELECT 'enrich_order_lines', count(*), [UNPACK(count(COLUMNS(*)))], sum(line_gross_revenue)
    FROM enrich_order_lines
    UNION ALL
    SELECT 'stage_returns', count(*), [UNPACK(count(COLUMNS(*)))], sum(refund_amount)
    FROM stage_returns
    UNION ALL
    SELECT 'dim_product', count(*), [UNPACK(count(COLUMNS(*)))], sum(unit_cost) FROM dim_product
    UNION ALL
    SELECT 'stage_customers', count(*), [UNPACK(count(COLUMNS(*)))], sum(length(last_name))::BIGINT
    FROM stage_customers
    UNION ALL
    SELECT 'fct_ad_spend', count(*), [UNPACK(count(COLUMNS(*)))], sum(spend) FROM fct_ad_spend
    UNION ALL
    SELECT 'dim_geography', count(*), [UNPACK(count(COLUMNS(*)))], sum(population_millions)
    FROM dim_geography
)
SELECT table_name, unnest(['parquet', 'csv']) AS file_format, row_count,
       (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells,
       ifnull(total, 0) AS control_total
FROM sizes
