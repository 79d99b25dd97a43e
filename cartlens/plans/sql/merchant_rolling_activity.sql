WITH engaged AS (
    SELECT * FROM dated_log WHERE action_type <> 0 AND seller_id IS NOT NULL
), weeks AS (
    SELECT seller_id, user_id, age, day + CAST(age AS INT) AS last_day
    FROM engaged, range(7) ages(age)
)
SELECT seller_id, strftime(last_day, '%m%d') AS time_stamp, count(*) FILTER (age = 0) AS actions,
       count(*) AS actions_7d, count(DISTINCT user_id) AS users_7d
FROM weeks
GROUP BY seller_id, last_day
HAVING actions > 0
