WITH typed AS (
    SELECT * EXCLUDE (list_price, unit_cost),
           list_price::DECIMAL(20,2) AS price, unit_cost::DECIMAL(20,2) AS known_cost
    FROM stage_products
), sorted AS (
    SELECT category, count(*) AS n,
           list(struct_pack(known_cost, price) ORDER BY known_cost / price) AS shares
    FROM typed
    WHERE known_cost IS NOT NULL AND price > 0
    GROUP BY category
), middle AS (
    SELECT category, shares[(n + 1) // 2] AS a, shares[n // 2 + 1] AS b FROM sorted
), costed AS (
    SELECT typed.*,
           coalesce(known_cost,
                    {{quotient: price * (a.known_cost * b.price + b.known_cost * a.price);
                                2 * a.price * b.price; 2}}) AS unit_cost
    FROM typed LEFT JOIN middle USING (category)
)
SELECT product_key, sku, product_name, category, price AS list_price, unit_cost,
       known_cost IS NULL AS unit_cost_is_imputed, weight_lbs, valid_from, valid_to, is_current,
       {{quotient: price - unit_cost; price; 4}} AS list_gross_margin_pct
FROM costed
