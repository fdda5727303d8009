WITH baskets AS (
    SELECT basket_id, min(state_code) AS state_code, sum(gross_revenue) AS gross_revenue,
           sum(discounted_revenue) AS discounted_revenue, sum(quantity)::BIGINT AS units,
           ifnull(sum(billable_weight_lbs * quantity), 0) AS weight_lbs
    FROM price_basket_lines
    GROUP BY basket_id
)
SELECT basket_id, state_code, shipping_zone, gross_revenue, discounted_revenue, units, weight_lbs,
       if(discounted_revenue < 50, 7.95, 0) AS shipping_revenue,
       round(3.60 + 1.15 * shipping_zone + (0.32 + 0.20 * shipping_zone) * weight_lbs, 2)
           AS shipping_cost,
       round(discounted_revenue * ifnull(tax_rate, 0), 2) AS sales_tax,
       round(0.029 * (discounted_revenue + shipping_revenue + sales_tax) + 0.30, 2) AS payment_fee,
       3.60 + 0.75 * units AS pick_pack_cost
FROM baskets
LEFT JOIN dim_geography USING (state_code)
LEFT JOIN state_tax_rates USING (state_code)
