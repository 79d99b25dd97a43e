WITH RECURSIVE visits AS (
    SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY day) AS step
    FROM merchant_purchase_days
), links AS (
    SELECT a.seller_id AS source, b.seller_id AS target, count(DISTINCT a.user_id) AS weight,
           weight / sum(weight) OVER (PARTITION BY a.seller_id) AS share
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND b.step = a.step + 1
    WHERE a.seller_id <> b.seller_id
    GROUP BY a.seller_id, b.seller_id
), scores AS (
    SELECT 0 AS iteration, seller_id, 1 / count(*) OVER () AS score FROM visits GROUP BY seller_id
    UNION ALL
    SELECT iteration + 1, seller_id,
           (0.15 + 0.85 * sum(if(source IS NULL, score, 0)) OVER ()) / count(*) OVER ()
               + 0.85 * coalesce(received, 0)
    FROM scores
    LEFT JOIN (SELECT DISTINCT source FROM links) ON source = seller_id
    LEFT JOIN (
        SELECT target, sum(score * share) AS received
        FROM scores JOIN links ON source = seller_id
        GROUP BY target
    ) ON target = seller_id
    WHERE iteration < 20
)
SELECT seller_id, score FROM scores WHERE iteration = 20
