WITH items AS (SELECT item_id, count(*) AS baskets FROM basket_items GROUP BY item_id)
SELECT item_a, item_b, together, a.baskets AS baskets_a, b.baskets AS baskets_b,
       together * (SELECT count(DISTINCT (user_id, day)) FROM basket_items)
           / (a.baskets * b.baskets) AS lift
FROM basket_pairs JOIN items a ON a.item_id = item_a JOIN items b ON b.item_id = item_b
