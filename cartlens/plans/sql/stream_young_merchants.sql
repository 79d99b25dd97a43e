SELECT seller_id, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, seller_id) AS INT) AS merchant_rank
FROM sale_engagement JOIN user_info USING (user_id)
WHERE seller_id IS NOT NULL AND age_range IN (1, 2, 3)
GROUP BY seller_id
QUALIFY merchant_rank <= 100
