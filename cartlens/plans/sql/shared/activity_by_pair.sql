-- The eight activity features of every user-merchant pair.
SELECT user_id, seller_id AS merchant_id,
       count(item_id) AS total_logs,
       nullif(count(DISTINCT item_id), 0) AS unique_item_ids,
       nullif(count(DISTINCT cat_id), 0) AS categories,
       nullif(count(DISTINCT time_stamp), 0) AS browse_days,
       if(count(action_type) > 0, count(item_id) FILTER (action_type = 0), NULL) AS one_clicks,
       if(count(action_type) > 0, count(item_id) FILTER (action_type = 1), NULL) AS shopping_carts,
       if(count(action_type) > 0, count(item_id) FILTER (action_type = 2), NULL) AS purchase_times,
       if(count(action_type) > 0, count(item_id) FILTER (action_type = 3), NULL) AS favourite_times
FROM user_log
WHERE user_id IS NOT NULL AND seller_id IS NOT NULL
GROUP BY user_id, seller_id
