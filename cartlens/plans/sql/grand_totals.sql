SELECT count(DISTINCT item_id) AS n_rows, count(item_id) AS total FROM sale_engagement
