SELECT age_range, count(*) AS count, count(*) / sum(count(*)) OVER () AS ratio
FROM sale_purchases JOIN user_info USING (user_id)
WHERE age_range BETWEEN 1 AND 8
GROUP BY age_range
