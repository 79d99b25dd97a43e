SELECT * FROM user_info WHERE age_range BETWEEN 1 AND 8
