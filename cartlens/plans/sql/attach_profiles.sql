SELECT user_id, row_id, merchant_id, label, age_range, gender
FROM train_pairs LEFT JOIN single_profiles USING (user_id)
