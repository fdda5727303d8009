WITH classified AS (
    SELECT ifnull(gross_revenue > 0 AND discount >= 0.31 * gross_revenue, false) AS is_deep,
           ifnull(shipping_zone IN (6, 7, 8), false) AS is_far, shipping_zone,
           ifnull(discounted_revenue, 0) AS revenue, ifnull(cm2, 0) AS margin
    FROM order_margins
)
SELECT if(grouping(shipping_zone) = 1, 'quadrant', 'deep_zone') AS grain,
       is_deep, is_far, shipping_zone, count(*) AS orders,
       sum(revenue) AS discounted_revenue, sum(margin) AS cm2,
       avg(revenue) AS aov, avg(margin) AS cm2_per_order,
       {{ratio: sum(margin); sum(revenue)}} AS cm2_share,
       count(*) / (SELECT count(*) FROM classified) AS order_share,
       {{ratio: avg(margin); (SELECT avg(margin) FROM classified)}} AS ratio_to_blended
FROM classified
GROUP BY is_deep, is_far, ROLLUP (shipping_zone)
HAVING grouping(shipping_zone) = 1 OR is_deep AND shipping_zone IS NOT NULL
