SELECT row_id, user_id, merchant_id, label,
       last_value(COLUMNS(* EXCLUDE (row_id, user_id, merchant_id, label)) IGNORE NULLS)
           OVER (ORDER BY row_id)
FROM open_features
