WITH settled AS (
    SELECT * FROM fct_order_lines WHERE order_date <= DATE '2025-11-01'
), recent AS (
    SELECT category, order_date, DATE '2025-12-31' - order_date AS age_days,
           ifnull(sum(discounted_revenue), 0) AS discounted_revenue,
           sum(refund_amount) AS refunds_so_far
    FROM fct_order_lines
    WHERE order_date BETWEEN DATE '2025-11-02' AND DATE '2025-12-31'
    GROUP BY ALL
), rated AS (
    SELECT *, {{ratio:
        (SELECT ifnull(sum(r.refund_amount), 0)
         FROM settled s JOIN fct_returns r USING (order_line_key)
         WHERE s.category IS NOT DISTINCT FROM o.category
           AND r.return_date - s.order_date BETWEEN o.age_days + 1 AND 60);
        (SELECT sum(discounted_revenue) FROM settled s
         WHERE s.category IS NOT DISTINCT FROM o.category)}} AS late_rate
    FROM recent o
)
SELECT *, late_rate * discounted_revenue AS expected_refunds FROM rated
