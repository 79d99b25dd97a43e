WITH intents AS (
    SELECT user_id, item_id, action_type, CAST(DATE '2023-11-11' - max(day) AS INT) AS lead_days
    FROM dated_log
    WHERE action_type IN (1, 3) AND time_stamp < '1111'
      AND user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
), bought AS (
    SELECT DISTINCT user_id, item_id, true AS converts FROM sale_purchases
)
SELECT action_type, lead_days, count(*) AS intents, count(converts) AS converted,
       count(converts) / count(*) AS conversion
FROM intents LEFT JOIN bought USING (user_id, item_id)
GROUP BY action_type, lead_days
