WITH users AS (
    SELECT user_id, CAST(NULL AS BIGINT) AS merchant_id, count(*) AS n_rows,
           count(DISTINCT (age_range, gender)) AS variants
    FROM user_info WHERE user_id IS NOT NULL GROUP BY user_id
), pairs AS (
    SELECT user_id, merchant_id, count(*) AS n_rows, list(label) AS labels,
           count(*) FILTER (in_train) AS train_rows, count(*) FILTER (NOT in_train) AS test_rows
    FROM (SELECT *, true AS in_train FROM train_pairs
          UNION ALL SELECT *, NULL, false FROM test_pairs)
    WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY user_id, merchant_id
)
SELECT 'repeated_profile' AS finding, user_id, merchant_id, n_rows FROM users WHERE n_rows > 1
UNION ALL
SELECT 'conflicting_profile', user_id, merchant_id, n_rows FROM users WHERE variants > 1
UNION ALL
SELECT 'repeated_pair', user_id, merchant_id, n_rows
FROM pairs WHERE train_rows > 1 OR test_rows > 1
UNION ALL
SELECT 'conflicting_label', user_id, merchant_id, n_rows
FROM pairs WHERE list_contains(labels, 0) AND list_contains(labels, 1)
UNION ALL
SELECT 'pair_in_both', user_id, merchant_id, n_rows
FROM pairs WHERE train_rows > 0 AND test_rows > 0
UNION ALL
SELECT 'pair_without_history', user_id, merchant_id, n_rows
FROM pairs ANTI JOIN activity_by_pair USING (user_id, merchant_id)
