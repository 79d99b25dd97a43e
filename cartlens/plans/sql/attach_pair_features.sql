SELECT user_id, merchant_id, * EXCLUDE (user_id, merchant_id)
FROM train_pairs LEFT JOIN activity_by_pair USING (user_id, merchant_id)
