SELECT if(shipping_zone <= 3, 'Z2-Z3', if(shipping_zone <= 5, 'Z4-Z5', 'Z6-Z8')) AS zone_band,
       if(discount_depth < 0.13, '0-12%',
          if(discount_depth < 0.25, '13-24%', if(discount_depth < 0.31, '25-30%', '31%+')))
           AS discount_band,
       count(*) AS orders, {{quotient: sum(cm2); count(cm2); 2}} AS cm2_per_order
FROM order_margins
WHERE year(order_date) = 2025
GROUP BY 1, 2
