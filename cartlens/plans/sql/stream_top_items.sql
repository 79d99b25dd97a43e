SELECT item_id, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, item_id) AS INT) AS item_rank
FROM sale_engagement
WHERE item_id IS NOT NULL
GROUP BY item_id
QUALIFY item_rank <= 100
