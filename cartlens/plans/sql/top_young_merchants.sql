SELECT seller_id, count(*) AS count
FROM sale_engagement JOIN user_info USING (user_id)
WHERE seller_id IS NOT NULL AND age_range IN (1, 2, 3)
GROUP BY seller_id
ORDER BY count DESC, seller_id
LIMIT 100
