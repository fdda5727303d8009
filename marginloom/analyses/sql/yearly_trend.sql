WITH spent AS (SELECT year(spend_date) AS cal_year, sum(spend) AS ads FROM fct_ad_spend GROUP BY 1)
SELECT cal_year, sum(gross_revenue) AS gross_revenue, sum(net_revenue) AS net_revenue,
       count(DISTINCT order_id) AS orders, sum(cm2) - ads AS cm3,
       {{quotient: sum(cm1); sum(net_revenue); 4}} AS cm1_margin,
       {{quotient: sum(cm2); sum(net_revenue); 4}} AS cm2_margin,
       {{quotient: sum(cm2) - ads; sum(net_revenue); 4}} AS cm3_margin,
       {{quotient: sum(discounted_revenue); count(DISTINCT order_id); 3}} AS aov,
       {{quotient: sum(net_revenue); ads; 3}} AS mer,
       {{quotient: sum(discount); sum(gross_revenue); 4}} AS discount_rate,
       {{quotient: sum(refund_amount); sum(gross_revenue); 4}} AS return_rate,
       round(favg({{ratio: unit_cost; list_price}})::DECIMAL(28,12), 4) AS unit_cost_ratio
FROM fct_order_lines
JOIN dim_product USING (product_key)
JOIN spent ON cal_year = year(order_date)
GROUP BY cal_year, ads
