SELECT user_id, merchant_id, browse_days FROM activity_by_pair
