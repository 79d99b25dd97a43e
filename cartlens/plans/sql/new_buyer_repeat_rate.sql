WITH purchases AS (
    SELECT *, min(day) OVER (PARTITION BY seller_id, user_id) AS first_day
    FROM merchant_purchase_days
)
SELECT seller_id, count(DISTINCT user_id) AS new_buyers,
       count(DISTINCT user_id) FILTER (day - first_day BETWEEN 1 AND 90) AS repeaters,
       repeaters / new_buyers AS repeat_rate
FROM purchases
WHERE first_day <= DATE '2023-08-14'
GROUP BY seller_id
