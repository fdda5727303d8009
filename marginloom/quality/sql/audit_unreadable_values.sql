WITH cells AS (
    SELECT 'raw_orders' AS table_name, *
    FROM (UNPIVOT raw_orders ON COLUMNS(*) INTO NAME column_name VALUE raw_value)
    UNION ALL SELECT 'raw_order_lines', * FROM (UNPIVOT raw_order_lines ON COLUMNS(*))
    UNION ALL SELECT 'raw_returns', * FROM (UNPIVOT raw_returns ON COLUMNS(*))
    UNION ALL SELECT 'raw_ad_spend', * FROM (UNPIVOT raw_ad_spend ON COLUMNS(*))
)
SELECT *, count(*) AS occurrences
FROM cells
WHERE CASE
    WHEN column_name LIKE '%date' THEN {{date: raw_value}} IS NULL
    WHEN column_name IN ('is_first_order', 'restocked') THEN {{boolean: raw_value}} IS NULL
    WHEN column_name IN ('order_seq', 'order_units', 'line_number', 'quantity', 'quantity_returned',
                         'click_count', 'platform_reported_conversions')
         OR (table_name, column_name) = ('raw_orders', 'shipping_zone')
        THEN {{whole: raw_value; INT}} IS NULL
    WHEN column_name = 'impressions' THEN {{whole: raw_value; BIGINT}} IS NULL
    WHEN column_name IN ('order_weight', 'billable_weight_lbs')
        THEN {{decimal: raw_value; 8}} IS NULL
    WHEN column_name IN ('shipping_revenue', 'sales_tax', 'payment_fee')
         OR column_name LIKE '%cost' OR column_name LIKE '%alloc'
        THEN {{decimal: raw_value; 10}} IS NULL
    WHEN column_name IN ('order_gross_revenue', 'order_net_revenue', 'unit_price_gross',
                         'refund_amount', 'cogs_recovered', 'spend')
         OR column_name LIKE 'line%'
        THEN {{decimal: raw_value; 12}} IS NULL
    WHEN column_name = 'platform_reported_revenue' THEN {{decimal: raw_value; 14}} IS NULL
    END
GROUP BY ALL
