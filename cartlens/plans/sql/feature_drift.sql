WITH pairs AS (
    SELECT user_id, merchant_id, true AS learned FROM train_pairs
    UNION ALL
    SELECT user_id, merchant_id, false FROM test_pairs
), features AS (
    SELECT learned, coalesce(age_range, 0) AS age_range, coalesce(gender, 2) AS gender,
           coalesce(COLUMNS(* EXCLUDE (learned, user_id, merchant_id, age_range, gender)), 0)
    FROM pairs
    LEFT JOIN single_profiles USING (user_id)
    LEFT JOIN activity_by_pair USING (user_id, merchant_id)
), cumulative AS (
    SELECT *,
           count(*) FILTER (learned) OVER so_far / nullif(count(*) FILTER (learned) OVER whole, 0)
           - count(*) FILTER (NOT learned) OVER so_far
               / nullif(count(*) FILTER (NOT learned) OVER whole, 0) AS gap
    FROM (UNPIVOT features ON COLUMNS(* EXCLUDE (learned)) INTO NAME feature VALUE value)
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, avg(value) FILTER (learned) AS learned_mean,
       avg(value) FILTER (NOT learned) AS scored_mean, max(abs(gap)) AS distance
FROM cumulative
GROUP BY feature
