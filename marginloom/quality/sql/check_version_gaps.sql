WITH periods AS (SELECT * FROM dim_product WHERE valid_from <= valid_to)
SELECT DISTINCT sku, valid_to + 1 AS gap_from,
       (SELECT min(later.valid_from) - 1 FROM periods later
        WHERE later.sku = p.sku AND later.valid_from > p.valid_to) AS gap_to
FROM periods p
WHERE gap_to IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM periods other WHERE other.sku = p.sku
                  AND p.valid_to + 1 BETWEEN other.valid_from AND other.valid_to)
