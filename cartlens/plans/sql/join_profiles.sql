SELECT user_id, item_id, cat_id, seller_id AS merchant_id, brand_id, time_stamp, action_type,
       nullif(age_range, 0) AS age_range, nullif(gender, 2) AS gender
FROM user_log JOIN user_info USING (user_id)
