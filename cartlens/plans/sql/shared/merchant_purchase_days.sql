-- The distinct valid days on which each user bought from each merchant.
SELECT DISTINCT seller_id, user_id, day
FROM dated_log
WHERE action_type = 2 AND user_id IS NOT NULL AND seller_id IS NOT NULL
