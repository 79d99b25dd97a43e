-- The labelled pairs with their ten features, null where missing.
SELECT row_id, user_id, merchant_id, label,
       CAST(COLUMNS(* EXCLUDE (row_id, user_id, merchant_id, label)) AS DOUBLE)
FROM train_pairs
LEFT JOIN single_profiles USING (user_id)
LEFT JOIN activity_by_pair USING (user_id, merchant_id)
