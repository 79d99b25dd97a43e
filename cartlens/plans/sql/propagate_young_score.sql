WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, seller_id
    FROM user_log
    WHERE action_type <> 0 AND user_id IS NOT NULL AND seller_id IS NOT NULL
), known AS (
    SELECT user_id, CAST(max(age_range) <= 3 AS DOUBLE) AS fixed
    FROM user_info WHERE age_range BETWEEN 1 AND 8 GROUP BY user_id
), scores AS (
    SELECT 0 AS iteration, user_id, fixed, count(*) AS merchants, coalesce(fixed, 0.5) AS score
    FROM links LEFT JOIN known USING (user_id)
    GROUP BY user_id, fixed
    UNION ALL
    SELECT iteration + 1, user_id, fixed, count(*), coalesce(fixed, avg(merchant_score))
    FROM (
        SELECT *, avg(score) OVER (PARTITION BY seller_id) AS merchant_score
        FROM scores JOIN links USING (user_id)
    )
    WHERE iteration < 10
    GROUP BY iteration, user_id, fixed
)
SELECT user_id, merchants, score AS young_score FROM scores WHERE iteration = 10 AND fixed IS NULL
