WITH scored AS (
    SELECT label,
           (SELECT count(*) FROM user_log
            WHERE user_id = pairs.user_id AND seller_id = merchant_id) AS score
    FROM train_pairs pairs
    WHERE label IN (0, 1)
)
SELECT DISTINCT score AS threshold,
       count(*) FILTER (label = 1) OVER selected AS true_positives,
       count(*) FILTER (label = 0) OVER selected AS false_positives,
       avg(label) OVER selected AS "precision",
       sum(label) OVER selected / nullif(sum(label) OVER (), 0) AS recall,
       sum(1 - label) OVER selected / nullif(sum(1 - label) OVER (), 0) AS false_positive_rate
FROM scored
WINDOW selected AS (ORDER BY score DESC)
