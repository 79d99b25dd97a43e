SELECT item_id, count(*) AS count, count(*) / sum(count(*)) OVER () AS ratio
FROM sale_engagement
WHERE item_id IS NOT NULL
GROUP BY item_id
