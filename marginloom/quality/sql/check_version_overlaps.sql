SELECT sku, a.product_key AS key_a, b.product_key AS key_b,
       a.valid_from AS from_a, a.valid_to AS to_a, b.valid_from AS from_b, b.valid_to AS to_b
FROM dim_product a JOIN dim_product b USING (sku)
WHERE key_a < key_b AND NOT (to_a < from_b OR to_b < from_a)
