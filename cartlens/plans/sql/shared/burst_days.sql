-- The days on which a user clicked 50 items and did little else.
SELECT user_id, time_stamp, count(*) AS actions, count(*) FILTER (action_type = 0) AS n_clicks,
       count(DISTINCT item_id) FILTER (action_type = 0) AS items_clicked,
       count(DISTINCT seller_id) FILTER (action_type = 0) AS merchants_clicked
FROM dated_log
WHERE user_id IS NOT NULL
GROUP BY user_id, time_stamp
HAVING items_clicked >= 50 AND 100 * n_clicks >= 95 * actions
