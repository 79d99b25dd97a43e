WITH young AS (
    SELECT seller_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, seller_id) AS place
    FROM sale_engagement JOIN user_info USING (user_id)
    WHERE seller_id IS NOT NULL AND age_range IN (1, 2, 3)
    GROUP BY seller_id
), unlisted AS (
    SELECT seller_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, seller_id) AS place
    FROM unlisted_engagement
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
)
SELECT seller_id, coalesce(young.n, 0) AS young_count, young.place AS young_rank,
       coalesce(unlisted.n, 0) AS unlisted_count, unlisted.place AS unlisted_rank
FROM young FULL JOIN unlisted USING (seller_id)
WHERE young.place <= 100 OR unlisted.place <= 100
