WITH codes AS (
    SELECT user_id, 'gender' AS dimension, gender AS code FROM user_info WHERE gender IN (0, 1)
    UNION ALL
    SELECT user_id, 'age_range', age_range FROM user_info WHERE age_range BETWEEN 1 AND 8
)
SELECT dimension, code, count(DISTINCT user_id) AS num,
       num / sum(num) OVER (PARTITION BY dimension) AS ratio
FROM user_log JOIN codes USING (user_id)
WHERE action_type = 2
GROUP BY dimension, code
