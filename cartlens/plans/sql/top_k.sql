SELECT seller_id, count(*) AS count
FROM user_log
WHERE seller_id IS NOT NULL
GROUP BY seller_id
ORDER BY count DESC, seller_id
LIMIT 100
