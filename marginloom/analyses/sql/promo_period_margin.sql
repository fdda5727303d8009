SELECT year_month IN (SELECT strftime(starts_on, '%Y-%m') FROM promo_windows) AS is_promo_month,
       count(*) AS month_count, sum(net_revenue) AS net_revenue, avg(cm3_margin) AS mean_cm3_margin
FROM monthly_margin
GROUP BY 1
