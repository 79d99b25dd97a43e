SELECT user_id, merchant_id, unique_item_ids FROM activity_by_pair
