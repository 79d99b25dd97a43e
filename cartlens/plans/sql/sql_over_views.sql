SELECT age_range, gender, count(DISTINCT user_id) AS num
FROM user_log JOIN user_info USING (user_id)
WHERE action_type = 2 AND age_range BETWEEN 1 AND 8 AND gender IN (0, 1)
GROUP BY age_range, gender
