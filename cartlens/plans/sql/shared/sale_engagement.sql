-- The sale day's actions other than clicks.
SELECT * FROM user_log WHERE time_stamp = '1111' AND action_type <> 0
