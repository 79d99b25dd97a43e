SELECT age_range, gender, seller_id, count(*) AS count,
       CAST(row_number() OVER segment AS INT) AS merchant_rank
FROM sale_engagement JOIN user_info USING (user_id)
WHERE seller_id IS NOT NULL AND age_range BETWEEN 1 AND 8 AND gender IN (0, 1)
GROUP BY age_range, gender, seller_id
WINDOW segment AS (PARTITION BY age_range, gender ORDER BY count(*) DESC, seller_id)
QUALIFY merchant_rank <= 100
