SELECT time_stamp, item_id, count(*) AS count,
       CAST(row_number() OVER (PARTITION BY time_stamp ORDER BY count(*) DESC, item_id) AS INT)
           AS item_rank
FROM dated_log
WHERE action_type <> 0 AND item_id IS NOT NULL
GROUP BY time_stamp, item_id
QUALIFY item_rank <= 100
