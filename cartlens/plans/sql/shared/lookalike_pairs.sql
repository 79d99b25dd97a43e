-- The pairs of accounts with five or more items that share half of them.
WITH owned AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM user_log
    WHERE action_type = 2 AND user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY user_id, item_id
    QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_items,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM owned a JOIN owned b USING (item_id)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING jaccard >= 0.5
