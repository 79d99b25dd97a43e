SELECT * FROM user_info WHERE gender IN (0, 1)
