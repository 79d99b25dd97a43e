WITH predictions AS (
    SELECT label = 1 AS repeated,
           (SELECT count(*) >= 3 FROM user_log
            WHERE user_id = pairs.user_id AND seller_id = merchant_id AND action_type = 2) AS said
    FROM train_pairs pairs
    WHERE label IN (0, 1)
)
SELECT count(*) AS n_rows,
       count(*) FILTER (said AND repeated) AS true_positives,
       count(*) FILTER (said AND NOT repeated) AS false_positives,
       count(*) FILTER (NOT said AND NOT repeated) AS true_negatives,
       count(*) FILTER (NOT said AND repeated) AS false_negatives,
       avg(CAST(said = repeated AS INT)) AS accuracy,
       greatest(avg(CAST(repeated AS INT)), avg(CAST(NOT repeated AS INT))) AS majority_accuracy
FROM predictions
