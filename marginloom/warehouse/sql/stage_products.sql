SELECT product_key, sku, trim(product_name, ' ') AS product_name, category,
       {{decimal: list_price; 10}} AS list_price,
       {{decimal: unit_cost; 10}} AS unit_cost,
       {{decimal: unit_cost; 10}} IS NULL AS unit_cost_missing,
       {{decimal: weight_lbs; 6}} AS weight_lbs,
       {{date: valid_from}} AS valid_from,
       coalesce({{date: valid_to}}, DATE '9999-12-31') AS valid_to,
       {{boolean: is_current}} AS is_current
FROM raw_products
