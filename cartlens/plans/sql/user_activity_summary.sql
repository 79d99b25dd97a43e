WITH days AS (SELECT DISTINCT time_stamp, time_stamp AS valid_day FROM dated_log)
SELECT user_id, count(*) AS actions, count(*) FILTER (action_type = 2) AS purchases,
       count(DISTINCT seller_id) AS merchants_visited, count(DISTINCT item_id) AS items_seen,
       count(DISTINCT seller_id) FILTER (action_type = 2) AS merchants_bought,
       count(DISTINCT valid_day) AS active_days,
       count(DISTINCT valid_day) FILTER (action_type = 2) AS purchase_days,
       max(valid_day) FILTER (action_type = 2) AS last_purchase_day
FROM user_log LEFT JOIN days USING (time_stamp)
WHERE user_id IS NOT NULL
GROUP BY user_id
