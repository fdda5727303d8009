WITH valued AS (
    SELECT channel, ltv_12m, first_order_cm2 FROM ltv_cac JOIN first_order_economics USING (channel)
)
SELECT a.channel AS channel_a, b.channel AS channel_b, a.ltv_12m - b.ltv_12m AS ltv_gap,
       a.first_order_cm2 - b.first_order_cm2 AS first_order_gap,
       ltv_gap - first_order_gap AS repeat_gap, {{ratio: repeat_gap; ltv_gap}} AS repeat_share
FROM valued a JOIN valued b ON a.channel < b.channel
