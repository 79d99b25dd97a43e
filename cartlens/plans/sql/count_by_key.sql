SELECT item_id, count(*) AS count FROM sale_engagement WHERE item_id IS NOT NULL GROUP BY item_id
