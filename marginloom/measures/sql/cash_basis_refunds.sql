SELECT date_trunc('month', day)::DATE AS month_start,
       ifnull(sum(accrued), 0) AS refunds_by_sale_date,
       ifnull(sum(paid), 0) AS refunds_by_return_date,
       count(return_id) AS return_records,
       refunds_by_return_date - refunds_by_sale_date AS difference
FROM (SELECT order_date AS day, refund_amount AS accrued FROM fct_order_lines
      UNION ALL BY NAME
      SELECT return_date AS day, refund_amount AS paid, return_id FROM fct_returns)
GROUP BY 1
