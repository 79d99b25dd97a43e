-- The sale day's purchases.
SELECT * FROM user_log WHERE time_stamp = '1111' AND action_type = 2
