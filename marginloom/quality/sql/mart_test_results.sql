WITH listed(model, columns) AS (
    SELECT 'fct_order_lines', to_json(t) FROM (
        SELECT list(COLUMNS('_key$|^(net_revenue|cm2)$')) FROM fct_order_lines) t
    UNION ALL SELECT 'dim_product', to_json(t) FROM (
        SELECT list(COLUMNS('^(product_key|category)$')) FROM dim_product) t
    UNION ALL SELECT 'dim_customer', to_json(t) FROM (
        SELECT list(COLUMNS('^(customer_key|cohort_month|home_geography_key)$'))
        FROM dim_customer) t
    UNION ALL SELECT 'dim_date', to_json(t) FROM (
        SELECT list(COLUMNS('^date_(key|day)$')) FROM dim_date) t
    UNION ALL SELECT 'dim_geography', to_json(t) FROM (
        SELECT list(COLUMNS('^(geography_key|shipping_zone)$')) FROM dim_geography) t
    UNION ALL SELECT 'dim_channel', to_json(t) FROM (
        SELECT list(COLUMNS('^channel_key$')) FROM dim_channel) t
    UNION ALL SELECT 'fct_ad_spend', to_json(t) FROM (
        SELECT list(COLUMNS('^(ad_spend_key|channel_key)$')) FROM fct_ad_spend) t
    UNION ALL SELECT 'fct_returns', to_json(t) FROM (
        SELECT list(COLUMNS('^(return_id|order_line_key)$')) FROM fct_returns) t
    UNION ALL SELECT 'fct_channel_economics_monthly', to_json(t) FROM (
        SELECT list(COLUMNS('^(month_start|acquisition_channel_key)$'))
        FROM fct_channel_economics_monthly) t
    UNION ALL SELECT 'fct_customer_cohorts', to_json(t) FROM (
        SELECT list(COLUMNS('^(cohort_month|months_since_first)$')) FROM fct_customer_cohorts) t
), tested AS (
    SELECT *, model || '.' || column_name AS name
    FROM (SELECT model, unnest(json_keys(columns)) AS column_name,
                 unnest(columns -> '$.*')::TEXT[] AS cells FROM listed)
), entries AS (
    SELECT name, unnest(cells) AS cell FROM tested
), links(name, parent) AS (
    VALUES ('fct_order_lines.order_date_key', 'dim_date.date_key'),
           ('fct_order_lines.product_key', 'dim_product.product_key'),
           ('fct_order_lines.customer_key', 'dim_customer.customer_key'),
           ('fct_order_lines.geography_key', 'dim_geography.geography_key'),
           ('fct_order_lines.acquisition_channel_key', 'dim_channel.channel_key'),
           ('fct_returns.order_line_key', 'fct_order_lines.order_line_key'),
           ('dim_customer.home_geography_key', 'dim_geography.geography_key'),
           ('fct_ad_spend.channel_key', 'dim_channel.channel_key')
), dangling AS (
    SELECT name, count(cell) AS n
    FROM (SELECT * FROM entries JOIN links USING (name)) child
    ANTI JOIN entries known ON known.name = child.parent AND known.cell = child.cell
    GROUP BY name
), counts(model, column_name, test_name, found) AS (
    SELECT model, column_name, 'not_null', len(cells) - list_count(cells)
    FROM tested
    WHERE name NOT IN ('dim_product.category', 'dim_customer.home_geography_key',
                       'fct_ad_spend.channel_key')
    UNION ALL
    SELECT model, column_name, 'unique',
           len([n FOR n IN map_values(list_histogram(cells)) IF n > 1])
    FROM tested
    WHERE name IN (SELECT parent FROM links)
       OR column_name IN ('date_day', 'ad_spend_key', 'return_id')
    UNION ALL
    SELECT model, column_name, 'relationships', n
    FROM tested JOIN links USING (name) LEFT JOIN dangling USING (name)
    UNION ALL
    SELECT model, column_name, 'accepted_values', len([cell FOR cell IN list_distinct(cells)
        IF cell NOT IN ('Outerwear', 'Tops', 'Bottoms', 'Footwear', 'Accessories', 'Bags')])
    FROM tested WHERE column_name = 'category'
)
SELECT * EXCLUDE (found), ifnull(found, 0) AS failures, if(found > 0, 'fail', 'pass') AS status
FROM counts
