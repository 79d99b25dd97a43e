WITH grouped AS (
    SELECT user_id,
           if(age_range BETWEEN 1 AND 8, CAST(age_range AS TEXT), 'unknown') AS age,
           if(gender IN (0, 1), CAST(gender AS TEXT), 'unknown') AS sex
    FROM sale_purchases LEFT JOIN user_info USING (user_id)
)
SELECT coalesce(age, 'all') AS age_group, coalesce(sex, 'all') AS gender_group,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       count(*) / (SELECT count(*) FROM grouped) AS ratio
FROM grouped
GROUP BY CUBE (age, sex)
HAVING count(*) > 0
