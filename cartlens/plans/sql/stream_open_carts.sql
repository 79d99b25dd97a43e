SELECT user_id, item_id, max(time_stamp) FILTER (action_type = 1) AS cart_day,
       max(time_stamp) FILTER (action_type = 2) AS last_purchase_day
FROM dated_log
WHERE user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY user_id, item_id
HAVING cart_day > coalesce(last_purchase_day, '')
