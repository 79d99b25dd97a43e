-- The distinct items that each user bought on each valid day.
SELECT DISTINCT user_id, day, item_id
FROM dated_log
WHERE action_type = 2 AND user_id IS NOT NULL AND item_id IS NOT NULL
