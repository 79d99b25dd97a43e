WITH voted AS (
    SELECT *, count(seller_id) OVER (PARTITION BY item_id, seller_id) AS seller_votes,
           count(cat_id) OVER (PARTITION BY item_id, cat_id) AS cat_votes,
           count(brand_id) OVER (PARTITION BY item_id, brand_id) AS brand_votes
    FROM user_log
    WHERE item_id IS NOT NULL
)
SELECT item_id,
       first(seller_id ORDER BY seller_votes DESC, seller_id) AS seller_id,
       first(cat_id ORDER BY cat_votes DESC, cat_id) AS cat_id,
       first(brand_id ORDER BY brand_votes DESC, brand_id) AS brand_id,
       count(*) AS actions,
       count(DISTINCT seller_id) > 1 OR count(DISTINCT cat_id) > 1 OR count(DISTINCT brand_id) > 1
           AS conflicting
FROM voted
GROUP BY item_id
