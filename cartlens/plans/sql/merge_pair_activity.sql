WITH statuses AS (
    SELECT user_id, seller_id AS merchant_id,
           CASE count(*) FILTER (time_stamp = '1111')
                WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS status
    FROM user_log
    GROUP BY user_id, seller_id
)
SELECT * FROM activity_by_pair JOIN statuses USING (user_id, merchant_id)
