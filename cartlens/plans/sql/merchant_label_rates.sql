WITH pairs AS (
    SELECT 'train' AS source, row_id, user_id, merchant_id,
           CAST((coalesce(user_id, 0) % 5 + 5) % 5 AS INT) AS fold, label
    FROM train_pairs
    UNION ALL
    SELECT 'test', row_id, user_id, merchant_id, NULL, NULL FROM test_pairs
), evidence AS (
    SELECT merchant_id, fold, count(*) AS n, sum(label) AS positives
    FROM pairs WHERE label IN (0, 1) GROUP BY ALL
)
SELECT p.source, p.row_id, p.user_id, p.merchant_id, p.fold,
       CAST(coalesce(sum(n) FILTER (e.merchant_id = p.merchant_id), 0) AS BIGINT) AS n_pairs,
       CAST(coalesce(sum(positives) FILTER (e.merchant_id = p.merchant_id), 0) AS BIGINT)
           AS repeaters,
       (repeaters + 20 * sum(positives) / sum(n)) / (n_pairs + 20) AS merchant_rate
FROM pairs p LEFT JOIN evidence e ON e.fold <> coalesce(p.fold, -1)
GROUP BY p.source, p.row_id, p.user_id, p.merchant_id, p.fold
