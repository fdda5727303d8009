WITH sliced AS (
    SELECT f.*, year(order_date) AS order_year, acquisition_channel_key AS channel, census_region
    FROM fct_order_lines f LEFT JOIN dim_geography USING (geography_key)
), sums AS (
    SELECT ifnull(nullif(concat_ws(',', if(grouping(order_year) = 0, 'order_year', NULL),
                                        if(grouping(channel) = 0, 'channel', NULL),
                                        if(grouping(category) = 0, 'category', NULL),
                                        if(grouping(census_region) = 0, 'census_region', NULL)),
                         ''), 'total') AS grain,
           order_year, channel, category, census_region,
           count(DISTINCT order_id) AS orders, count(DISTINCT customer_key) AS customers,
           sum(quantity)::BIGINT AS units, sum(units_returned)::BIGINT AS units_returned,
           sum(gross_revenue) AS gross_revenue, sum(discount) AS discount,
           sum(refund_amount) AS refunds,
           sum(COLUMNS(['discounted_revenue', 'net_revenue', 'cogs', 'cogs_recovered',
                        'shipping_revenue', 'shipping_cost', 'payment_fee', 'pick_pack_cost',
                        'return_shipping_cost', 'restock_labor_cost', 'cm1', 'cm2']))
    FROM sliced
    GROUP BY CUBE (order_year, channel, category, census_region)
    HAVING count(*) > 0
)
SELECT * EXCLUDE (cm1, cm2),
       shipping_cost + payment_fee + pick_pack_cost + return_shipping_cost + restock_labor_cost
           - shipping_revenue AS fulfillment_cost,
       refunds - cogs_recovered + return_shipping_cost + restock_labor_cost AS return_margin_impact,
       cm1, cm2,
       {{ratio: cm1; net_revenue}} AS cm1_margin,
       {{ratio: cm2; net_revenue}} AS cm2_margin,
       {{ratio: discount; gross_revenue}} AS discount_rate,
       {{ratio: refunds; gross_revenue}} AS dollar_return_rate,
       {{ratio: discounted_revenue; orders}} AS aov,
       {{ratio: cm2; orders}} AS cm2_per_order,
       {{ratio: cm2; units}} AS cm2_per_unit,
       {{ratio: units_returned; units}} AS unit_return_rate,
       {{ratio: return_margin_impact; units_returned}} AS cost_per_return
FROM sums
