SELECT user_id, merchant_id, categories FROM activity_by_pair
