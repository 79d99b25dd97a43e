SELECT user_id, item_id, cat_id, seller_id AS merchant_id, time_stamp, action_type FROM user_log
