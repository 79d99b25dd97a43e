WITH actions AS (
    SELECT *, min(day) FILTER (action_type = 2) OVER (PARTITION BY user_id, seller_id) AS first_day,
           day <= first_day AS known
    FROM dated_log
    WHERE user_id IS NOT NULL AND seller_id IS NOT NULL
)
SELECT user_id, seller_id AS merchant_id, strftime(first_day, '%m%d') AS first_purchase_day,
       CAST(count(*) FILTER (action_type = 2 AND day - first_day BETWEEN 1 AND 90) > 0 AS INT)
           AS label,
       count(item_id) FILTER (known) AS total_logs,
       nullif(count(DISTINCT item_id) FILTER (known), 0) AS unique_item_ids,
       nullif(count(DISTINCT cat_id) FILTER (known), 0) AS categories,
       count(DISTINCT day) FILTER (known) AS browse_days,
       count(item_id) FILTER (known AND action_type = 0) AS one_clicks,
       count(item_id) FILTER (known AND action_type = 1) AS shopping_carts,
       count(item_id) FILTER (known AND action_type = 2) AS purchase_times,
       count(item_id) FILTER (known AND action_type = 3) AS favourite_times
FROM actions
WHERE first_day <= DATE '2023-08-14'
GROUP BY user_id, seller_id, first_day
