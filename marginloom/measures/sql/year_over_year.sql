SELECT m.month_start, m.acquisition_channel_key AS channel, m.net_revenue, m.cm3,
       ly.net_revenue AS net_revenue_ly, ly.cm3 AS cm3_ly,
       {{ratio: m.net_revenue - ly.net_revenue; ly.net_revenue}} AS net_revenue_yoy,
       {{ratio: m.cm3; m.net_revenue}} - {{ratio: ly.cm3; ly.net_revenue}} AS cm3_margin_change
FROM fct_channel_economics_monthly m
LEFT JOIN fct_channel_economics_monthly ly
    ON ly.month_start + INTERVAL 12 MONTH = m.month_start
    AND ly.acquisition_channel_key IS NOT DISTINCT FROM m.acquisition_channel_key
WHERE m.month_start IS NOT NULL
