WITH observed AS (
    SELECT * FROM first_orders WHERE year(first_order_date) <= 2024
), earned AS (
    SELECT channel, count(DISTINCT customer_key) AS customers, count(*) AS orders,
           orders / customers AS orders_per_customer, ifnull(sum(cm2), 0) / customers AS ltv
    FROM order_margins JOIN observed USING (customer_key)
    WHERE order_date <= first_order_date + 365 AND channel IS NOT NULL
    GROUP BY 1
), costed AS (
    SELECT *, ifnull({{ratio:
        (SELECT sum(spend) FROM fct_ad_spend
         WHERE channel_key = channel AND year(spend_date) <= 2024);
        (SELECT count(*) FROM observed WHERE acquisition_channel = channel)}}, 0) AS cac
    FROM earned
)
SELECT *, {{ratio: ltv; cac}} AS ltv_to_cac FROM costed
