SELECT * FROM activity_by_pair SEMI JOIN test_pairs USING (user_id, merchant_id)
