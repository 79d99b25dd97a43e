WITH gaps AS (
    SELECT *, CAST(day - lag(day) OVER (PARTITION BY seller_id, user_id ORDER BY day) AS INT) AS gap
    FROM merchant_purchase_days
)
SELECT seller_id, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       count(gap) AS n_gaps, avg(gap) AS mean_gap,
       list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap,
       list(gap ORDER BY gap NULLS LAST)[(9 * count(gap) + 9) // 10] AS p90_gap
FROM gaps
GROUP BY seller_id
