WITH sizes AS (
    SELECT cohort_month, sum(cohort_customers)::BIGINT AS size
    FROM (SELECT DISTINCT cohort_month, acquisition_channel_key, cohort_customers
          FROM fct_customer_cohorts)
    GROUP BY 1
), cells AS (
    SELECT cohort_month, size AS cohort_customers, 'm' || months_since_first AS age,
           if(is_complete_window, active_customers / size, NULL) AS share
    FROM fct_customer_cohorts JOIN sizes USING (cohort_month)
)
SELECT * FROM cells PIVOT (sum(share) FOR age IN (
    'm0', 'm1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9', 'm10', 'm11',
    'm12', 'm13', 'm14', 'm15', 'm16', 'm17', 'm18', 'm19', 'm20', 'm21', 'm22', 'm23'))
