SELECT user_id, nullif(age_range, 0) AS age_range, nullif(gender, 2) AS gender FROM user_info
