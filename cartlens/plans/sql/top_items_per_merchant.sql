SELECT seller_id, item_id, count(*) AS count,
       CAST(row_number() OVER (PARTITION BY seller_id ORDER BY count(*) DESC, item_id) AS INT)
           AS item_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY seller_id) AS share
FROM sale_engagement
WHERE seller_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY seller_id, item_id
QUALIFY item_rank <= 10
