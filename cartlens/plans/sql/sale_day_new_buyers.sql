SELECT user_id, seller_id AS merchant_id,
       count(*) FILTER (action_type = 2 AND time_stamp = '1111') AS purchases,
       min(time_stamp) AS first_seen_day,
       user_id NOT IN (SELECT user_id FROM merchant_purchase_days WHERE day < DATE '2023-11-11')
           AS new_to_marketplace
FROM dated_log
WHERE user_id IS NOT NULL AND seller_id IS NOT NULL
GROUP BY user_id, seller_id
HAVING min(time_stamp) FILTER (action_type = 2) = '1111'
