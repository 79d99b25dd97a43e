SELECT age_range, count(*) AS count
FROM user_info
WHERE age_range IS NOT NULL
GROUP BY age_range
ORDER BY age_range
