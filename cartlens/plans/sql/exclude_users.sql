SELECT * FROM user_log ANTI JOIN skip_users USING (user_id)
