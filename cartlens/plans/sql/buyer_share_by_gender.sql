SELECT gender, count(DISTINCT user_id) AS num, num / sum(num) OVER () AS ratio
FROM user_log JOIN user_info USING (user_id)
WHERE action_type = 2 AND gender IN (0, 1)
GROUP BY gender
