-- The item pairs found in at least two baskets.
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS together
FROM basket_items a JOIN basket_items b USING (user_id, day)
WHERE a.item_id < b.item_id
GROUP BY ALL
HAVING count(*) >= 2
