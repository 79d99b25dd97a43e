SELECT * FROM user_log WHERE time_stamp = '1111'
