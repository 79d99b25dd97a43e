SELECT gender, count(*) AS count, count(*) / sum(count(*)) OVER () AS ratio
FROM sale_purchases JOIN user_info USING (user_id)
WHERE gender IN (0, 1)
GROUP BY gender
