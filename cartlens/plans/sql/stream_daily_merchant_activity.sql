SELECT seller_id, time_stamp,
       count(*) FILTER (action_type = 0) AS n_clicks,
       count(*) FILTER (action_type = 1) AS n_carts,
       count(*) FILTER (action_type = 2) AS n_purchases,
       count(*) FILTER (action_type = 3) AS n_favourites
FROM dated_log
WHERE seller_id IS NOT NULL AND action_type BETWEEN 0 AND 3
GROUP BY seller_id, time_stamp
