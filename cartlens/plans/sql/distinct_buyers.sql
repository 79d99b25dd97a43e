SELECT DISTINCT user_id, age_range
FROM user_log JOIN user_info USING (user_id)
WHERE action_type = 2 AND age_range BETWEEN 1 AND 8
