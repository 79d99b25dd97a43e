-- The sale day's engagement by users who are not on the skip list.
SELECT * FROM sale_engagement ANTI JOIN skip_users USING (user_id)
