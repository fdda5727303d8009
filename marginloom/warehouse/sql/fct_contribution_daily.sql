SELECT order_date_key, order_date, acquisition_channel_key, geography_key, category, sales_channel,
       count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units,
       sum(units_returned)::BIGINT AS units_returned,
       sum(COLUMNS(['gross_revenue', 'discount', 'discounted_revenue'])),
       sum(refund_amount) AS refunds,
       sum(COLUMNS(['net_revenue', 'cogs', 'cogs_recovered', 'shipping_revenue', 'shipping_cost',
                    'payment_fee', 'pick_pack_cost', 'return_shipping_cost', 'restock_labor_cost',
                    'cm1', 'cm2']))
FROM fct_order_lines
GROUP BY ALL
