WITH records AS (
    SELECT *, if(return_reason IN ('size_too_small', 'size_too_large'), 1, 0) AS on_size
    FROM fct_returns
)
SELECT sku, row_number() OVER (ORDER BY sum(ifnull(quantity_returned, 0)) DESC, sku) AS sort_order,
       sum(ifnull(quantity_returned, 0))::BIGINT AS units_returned, count(*) AS return_records,
       avg(on_size) AS size_reason_share,
       (SELECT avg(on_size) FROM records) AS overall_size_share
FROM records
WHERE sku IS NOT NULL
GROUP BY sku
QUALIFY sort_order <= 10
