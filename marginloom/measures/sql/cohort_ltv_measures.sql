WITH cells AS (
    SELECT *, year(cohort_month) AS cohort_year, acquisition_channel_key AS channel
    FROM fct_customer_cohorts
), sizes AS (
    SELECT cohort_year, channel, sum(cohort_customers)::BIGINT AS size
    FROM (SELECT DISTINCT cohort_year, channel, cohort_month, cohort_customers FROM cells)
    GROUP BY ALL
), ages AS (
    SELECT cohort_year, channel, months_since_first, sum(active_customers)::BIGINT AS active,
           ifnull(sum(cm2), 0) AS cm2, bool_and(is_complete_window) AS complete
    FROM cells GROUP BY ALL
), costs AS (
    SELECT year(month_start) AS cohort_year, acquisition_channel_key AS channel,
           {{ratio: sum(ad_spend); sum(new_customers)}} AS cac
    FROM fct_channel_economics_monthly GROUP BY ALL
)
SELECT cohort_year, channel, months_since_first, size AS cohort_customers,
       active AS active_customers, cm2 AS cohort_cm2, active / size AS retention_rate,
       cm2 / size AS ltv_per_customer,
       sum(cm2) OVER (PARTITION BY cohort_year, channel ORDER BY months_since_first) / size
           AS cumulative_ltv,
       if(complete, cumulative_ltv, NULL) AS cumulative_ltv_complete,
       {{ratio: cumulative_ltv; cac}} AS ltv_to_cac
FROM ages JOIN sizes USING (cohort_year, channel) LEFT JOIN costs USING (cohort_year, channel)
