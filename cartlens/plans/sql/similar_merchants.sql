WITH buyers AS (
    SELECT seller_id, user_id, count(*) OVER (PARTITION BY seller_id) AS total
    FROM user_log
    WHERE action_type = 2 AND user_id IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY seller_id, user_id
), neighbours AS (
    SELECT a.seller_id, b.seller_id AS other_seller_id, count(*) AS shared_buyers,
           count(*) / (a.total + b.total - count(*)) AS jaccard
    FROM buyers a JOIN buyers b USING (user_id)
    WHERE a.seller_id <> b.seller_id
    GROUP BY a.seller_id, b.seller_id, a.total, b.total
    HAVING count(*) >= 2
)
SELECT *, CAST(row_number() OVER closest AS INT) AS neighbour_rank
FROM neighbours
WINDOW closest AS (PARTITION BY seller_id ORDER BY jaccard DESC, other_seller_id)
QUALIFY neighbour_rank <= 10
