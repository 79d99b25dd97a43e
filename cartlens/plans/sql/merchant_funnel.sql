WITH clicks AS (
    SELECT seller_id, user_id, min(day) AS clicked_on
    FROM dated_log
    WHERE action_type = 0 AND user_id IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY ALL
), saves AS (
    SELECT seller_id, user_id, min(day) AS saved_on
    FROM dated_log JOIN clicks USING (seller_id, user_id)
    WHERE action_type IN (1, 3) AND day >= clicked_on
    GROUP BY ALL
), purchases AS (
    SELECT seller_id, user_id, min(day) AS bought_on
    FROM dated_log JOIN saves USING (seller_id, user_id)
    WHERE action_type = 2 AND day >= saved_on
    GROUP BY ALL
)
SELECT seller_id, count(*) AS clicked, count(saved_on) AS saved, count(bought_on) AS bought,
       bought / clicked AS conversion
FROM clicks
LEFT JOIN saves USING (seller_id, user_id)
LEFT JOIN purchases USING (seller_id, user_id)
GROUP BY seller_id
