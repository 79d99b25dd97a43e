SELECT CASE grouping(cat_id, brand_id) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END
           AS grain,
       cat_id, brand_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers
FROM sale_purchases
GROUP BY ROLLUP (cat_id, brand_id)
HAVING count(*) > 0
