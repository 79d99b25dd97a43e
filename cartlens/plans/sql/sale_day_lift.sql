SELECT seller_id, count(*) FILTER (time_stamp = '1111') AS sale_purchases,
       count(*) FILTER (time_stamp < '1111') AS base_purchases,
       sale_purchases / (nullif(base_purchases, 0) / 30) AS lift
FROM dated_log
WHERE action_type = 2 AND seller_id IS NOT NULL AND time_stamp BETWEEN '1012' AND '1111'
GROUP BY seller_id
