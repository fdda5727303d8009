WITH versioned AS (
    SELECT DISTINCT ON (basket_line_id) b.*, p.list_price, p.unit_cost, p.weight_lbs, p.category,
           EXISTS (SELECT 1 FROM promo_windows WHERE kind = 'black_friday'
                   AND order_date BETWEEN starts_on AND ends_on) AS in_black_friday,
           EXISTS (SELECT 1 FROM promo_windows WHERE kind = 'clearance'
                   AND order_date BETWEEN starts_on AND ends_on) AS in_clearance
    FROM basket_lines b
    JOIN dim_product p ON p.sku = b.sku AND order_date BETWEEN valid_from AND valid_to
    ORDER BY valid_from DESC, product_key DESC
)
SELECT basket_line_id, basket_id, state_code, quantity, unit_cost, in_black_friday, in_clearance,
       CASE WHEN in_black_friday THEN 'black_friday'
            WHEN in_clearance AND on_clearance THEN 'clearance'
            WHEN affiliate_code IS NOT NULL THEN 'affiliate'
            WHEN coupon_rate IS NOT NULL THEN 'coupon'
            ELSE 'none' END AS discount_kind,
       CASE discount_kind WHEN 'black_friday' THEN 0.35 WHEN 'clearance' THEN 0.40
            WHEN 'affiliate' THEN 0.25 ELSE ifnull(coupon_rate, 0.00) END AS discount_rate,
       list_price * quantity AS gross_revenue,
       round(gross_revenue * discount_rate, 2) AS discount,
       gross_revenue - discount AS discounted_revenue,
       round(weight_lbs * CASE category WHEN 'Outerwear' THEN 1.75 WHEN 'Bags' THEN 1.55
             WHEN 'Footwear' THEN 1.40 WHEN 'Bottoms' THEN 1.10 ELSE 1 END, 2)
           AS billable_weight_lbs
FROM versioned
WHERE quantity IS NOT NULL AND list_price IS NOT NULL
