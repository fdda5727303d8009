WITH sums AS (
    SELECT sum(gross_revenue) AS gross_revenue, sum(discount) AS discounts,
           sum(discounted_revenue) AS discounted_revenue, sum(refund_amount) AS refunds,
           sum(net_revenue) AS net_revenue, sum(cogs) - sum(cogs_recovered) AS cogs_net,
           sum(shipping_cost) + sum(payment_fee) + sum(pick_pack_cost) + sum(return_shipping_cost)
               + sum(restock_labor_cost) - sum(shipping_revenue) AS fulfillment,
           sum(cm1) AS cm1, sum(cm2) AS cm2,
           (SELECT sum(spend) FROM fct_ad_spend WHERE year(spend_date) = 2025) AS ad_spend,
           count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
           count(DISTINCT customer_key) FILTER (is_first_order) AS new_customers,
           sum(units_returned) AS units_back
    FROM fct_order_lines
    WHERE year(order_date) = 2025
)
SELECT * EXCLUDE (orders, units, new_customers, units_back), cm2 - ad_spend AS cm3,
       orders, units, new_customers,
       {{ratio: units_back; units}} AS unit_return_rate,
       {{ratio: discounted_revenue; orders}} AS aov,
       {{ratio: cm1; net_revenue}} AS cm1_margin,
       {{ratio: cm2; net_revenue}} AS cm2_margin,
       {{ratio: cm3; net_revenue}} AS cm3_margin,
       {{ratio: net_revenue; ad_spend}} AS mer,
       {{ratio: ad_spend; new_customers}} AS ncac
FROM sums
