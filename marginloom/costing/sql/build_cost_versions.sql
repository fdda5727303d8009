WITH standing AS (
    SELECT DISTINCT ON (sku, effective_date) *
    FROM cost_notices
    WHERE sku IS NOT NULL AND effective_date IS NOT NULL AND unit_cost IS NOT NULL
    ORDER BY received_at DESC NULLS LAST, notice_id DESC
)
SELECT sku || '-V' || row_number() OVER history AS product_key, sku,
       row_number() OVER history AS version_no, notice_id, unit_cost,
       effective_date AS valid_from,
       lead(effective_date) OVER history - 1 AS valid_to,
       lead(effective_date) OVER history IS NULL AS is_current
FROM standing
WINDOW history AS (PARTITION BY sku ORDER BY effective_date)
