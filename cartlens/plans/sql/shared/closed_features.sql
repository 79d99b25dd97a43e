-- The labelled pairs with their ten features, gaps set to unknown or 0.
SELECT row_id, label, coalesce(age_range, 0) AS age_range, coalesce(gender, 2) AS gender,
       coalesce(COLUMNS(* EXCLUDE (row_id, user_id, merchant_id, label, age_range, gender)), 0)
FROM open_features
