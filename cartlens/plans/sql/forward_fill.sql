SELECT user_id, row_id, merchant_id, label,
       last_value(age_range IGNORE NULLS) OVER (ORDER BY row_id) AS age_range,
       last_value(gender IGNORE NULLS) OVER (ORDER BY row_id) AS gender
FROM train_pairs LEFT JOIN single_profiles USING (user_id)
