SELECT row_id, user_id, merchant_id,
       CAST(COLUMNS(* EXCLUDE (row_id, user_id, merchant_id)) AS DOUBLE)
FROM test_pairs
LEFT JOIN single_profiles USING (user_id)
LEFT JOIN activity_by_pair USING (user_id, merchant_id)
