SELECT user_id, merchant_id, total_logs FROM activity_by_pair
