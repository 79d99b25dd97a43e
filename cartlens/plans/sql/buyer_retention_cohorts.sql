WITH purchases AS (
    SELECT user_id, CAST(month(day) AS INT) AS bought_in,
           min(bought_in) OVER (PARTITION BY user_id) AS cohort_month
    FROM dated_log
    WHERE action_type = 2 AND user_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM purchases GROUP BY cohort_month
)
SELECT cohort_month, bought_in - cohort_month AS months_later, count(DISTINCT user_id) AS buyers,
       cohort_size, buyers / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
