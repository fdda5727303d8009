WITH classified AS (
    SELECT *, discount_depth >= 0.31 AS deep, deep AND shipping_zone >= 6 AS deep_far,
           discount_depth < 0.31 OR shipping_zone < 6 AS other
    FROM order_margins
    WHERE year(order_date) = 2025
)
SELECT count(*) FILTER (deep_far) AS deep_far_orders,
       {{quotient: sum(cm2) FILTER (deep_far); count(cm2) FILTER (deep_far); 2}} AS deep_far_cm2,
       {{quotient: sum(cm2) FILTER (other); count(cm2) FILTER (other); 2}} AS other_cm2,
       count(*) FILTER (deep) AS deep_orders,
       round(sum(discount - 0.25 * gross_revenue) FILTER (deep)) AS recoverable_gross
FROM classified
