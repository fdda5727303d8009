SELECT strftime(d, '%Y%m%d')::INT AS date_key,
       d::DATE AS date_day,
       year(d) AS cal_year,
       quarter(d) AS cal_quarter,
       month(d) AS cal_month,
       strftime(d, '%b') AS month_name,
       date_trunc('month', d)::DATE AS month_start,
       strftime(d, '%Y-%m') AS year_month,
       day(d) AS day_of_month,
       isodow(d) AS iso_day_of_week,
       strftime(d, '%a') AS day_name,
       isodow(d) > 5 AS is_weekend,
       month(d) >= 10 AS is_holiday_season,
       -- Friday to Monday, when the Thursday before was November's fourth.
       isodow(d) IN (5, 6, 7, 1)
           AND strftime(d::DATE - ((isodow(d) + 3) % 7)::INT, '%m%d') BETWEEN '1122' AND '1128'
           AS is_bfcm
FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) days(d)
