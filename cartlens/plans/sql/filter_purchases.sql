SELECT * FROM user_log WHERE action_type = 2
