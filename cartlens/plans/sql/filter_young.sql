SELECT * FROM user_info WHERE age_range IN (1, 2, 3)
