SELECT age_range, count(DISTINCT user_id) AS num, num / sum(num) OVER () AS ratio
FROM user_log JOIN user_info USING (user_id)
WHERE action_type = 2 AND age_range BETWEEN 1 AND 8
GROUP BY age_range
