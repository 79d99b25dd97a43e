SELECT item_id, count(*) AS count, row_number() OVER ranking AS item_rank,
       sum(count(*)) OVER ranking / sum(count(*)) OVER () AS running_share
FROM user_log
WHERE action_type <> 0 AND item_id IS NOT NULL
GROUP BY item_id
WINDOW ranking AS (ORDER BY count(*) DESC, item_id)
