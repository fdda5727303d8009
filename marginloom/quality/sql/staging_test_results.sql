WITH listed(model, columns) AS (
    SELECT 'stage_orders', to_json(t) FROM (
        SELECT list(COLUMNS('^(order_(id|date|net_revenue)|customer_key|shipping_zone)$'))
        FROM stage_orders) t
    UNION ALL SELECT 'stage_order_lines', to_json(t) FROM (
        SELECT list(COLUMNS('^(order_(line_key|id|date)|quantity)$')) FROM stage_order_lines) t
    UNION ALL SELECT 'dim_product', to_json(t) FROM (
        SELECT list(COLUMNS('^(product_key|sku|valid_(from|to)|list_price)$')) FROM dim_product) t
    UNION ALL SELECT 'stage_returns', to_json(t) FROM (
        SELECT list(COLUMNS('^(return_(id|date|reason)|quantity_returned)$')) FROM stage_returns) t
    UNION ALL SELECT 'stage_customers', to_json(t) FROM (
        SELECT list(COLUMNS('^(customer_key|email)$')) FROM stage_customers) t
    UNION ALL SELECT 'dim_geography', to_json(t) FROM (
        SELECT list(COLUMNS('^(state_code|census_region)$')) FROM dim_geography) t
    UNION ALL SELECT 'fct_ad_spend', to_json(t) FROM (
        SELECT list(COLUMNS('^(spend_date|spend)$')) FROM fct_ad_spend) t
), tested AS (
    SELECT model, unnest(json_keys(columns)) AS column_name,
           unnest(columns -> '$.*')::TEXT[] AS cells, json_keys(columns)[1] AS first_column
    FROM listed
), domains(column_name, accepted) AS (
    VALUES ('shipping_zone', ['2', '3', '4', '5', '6', '7', '8']),
           ('return_reason', ['size_too_small', 'size_too_large', 'quality', 'not_as_described',
                              'changed_mind', 'damaged_in_transit']),
           ('census_region', ['Northeast', 'Midwest', 'South', 'West'])
), counts(model, column_name, test_name, found) AS (
    SELECT model, column_name, 'not_null', len(cells) - list_count(cells)
    FROM tested ANTI JOIN domains USING (column_name)
    UNION ALL
    SELECT model, column_name, 'unique',
           len([n FOR n IN map_values(list_histogram(cells)) IF n > 1])
    FROM tested WHERE column_name = first_column AND model NOT IN ('stage_orders', 'fct_ad_spend')
    UNION ALL
    SELECT model, column_name, 'accepted_values',
           len([cell FOR cell IN list_distinct(cells) IF cell NOT IN accepted])
    FROM tested JOIN domains USING (column_name)
)
SELECT * EXCLUDE (found), ifnull(found, 0) AS failures, if(found > 0, 'fail', 'pass') AS status
FROM counts
