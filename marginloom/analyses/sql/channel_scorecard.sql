WITH sums AS (
    SELECT acquisition_channel_key AS channel, channel_type, is_paid_acquisition,
           sum(net_revenue) AS net_revenue,
           (SELECT ifnull(sum(discounted_revenue), 0) FROM fct_order_lines f
            WHERE year(order_date) = 2025
              AND f.acquisition_channel_key IS NOT DISTINCT FROM m.acquisition_channel_key)
               AS checkout_revenue,
           sum(ad_spend) AS ad_spend, sum(cm2) AS cm2, sum(cm3) AS cm3,
           sum(new_customers)::BIGINT AS new_customers, sum(platform_reported_revenue) AS claimed
    FROM fct_channel_economics_monthly m
    WHERE year(month_start) = 2025
    GROUP BY 1, 2, 3
), scored AS (
    SELECT * EXCLUDE (claimed),
           {{quotient: cm3; net_revenue; 4}} AS cm3_margin,
           {{quotient: ad_spend; new_customers; 2}} AS ncac,
           {{quotient: claimed; ad_spend; 2}} AS platform_roas,
           {{quotient: net_revenue; ad_spend; 2}} AS true_roas,
           {{quotient: cm3; ad_spend; 2}} AS cm3_roas,
           {{quotient: checkout_revenue; ad_spend; 2}} AS checkout_roas
    FROM sums
)
SELECT *,
       if(platform_roas = 0, NULL, {{quotient: platform_roas - checkout_roas; checkout_roas; 4}})
           AS overattribution,
       row_number() OVER (ORDER BY platform_roas DESC NULLS LAST, channel) AS sort_order
FROM scored
