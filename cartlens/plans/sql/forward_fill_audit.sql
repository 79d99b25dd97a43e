WITH cells AS (
    FROM open_features
    UNPIVOT INCLUDE NULLS (value FOR feature IN (* EXCLUDE (row_id, user_id, merchant_id, label)))
), traced AS (
    SELECT *,
           max(if(value IS NULL, NULL, row_id)) OVER (PARTITION BY feature ORDER BY row_id)
               AS source
    FROM cells
)
SELECT feature, count(*) - count(value) AS gaps,
       count(*) FILTER (value IS NULL AND donor.user_id = traced.user_id) AS from_same_user,
       count(source) - count(value) - from_same_user AS from_other_user,
       count(*) - count(source) AS left_open
FROM traced LEFT JOIN train_pairs donor ON donor.row_id = source
GROUP BY feature
