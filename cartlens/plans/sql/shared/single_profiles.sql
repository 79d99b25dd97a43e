-- Each user's highest given age band and gender.
SELECT user_id, max(nullif(age_range, 0)) AS age_range, max(nullif(gender, 2)) AS gender
FROM user_info
WHERE user_id IS NOT NULL
GROUP BY user_id
