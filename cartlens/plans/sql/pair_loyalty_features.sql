WITH relations AS (
    SELECT user_id, seller_id AS merchant_id, CAST(count(*) > 1 AS INT) AS returned
    FROM merchant_purchase_days
    GROUP BY user_id, seller_id
), merchants AS (
    SELECT merchant_id, count(*) AS n, avg(returned) AS share FROM relations GROUP BY merchant_id
), users AS (
    SELECT user_id, count(*) AS n, avg(returned) AS share FROM relations GROUP BY user_id
)
SELECT train_pairs.*,
       coalesce(merchants.n, 0) AS merchant_buyers,
       coalesce(merchants.share, 0) AS merchant_return_share,
       coalesce(users.n, 0) AS user_merchants,
       coalesce(users.share, 0) AS user_return_share
FROM train_pairs LEFT JOIN merchants USING (merchant_id) LEFT JOIN users USING (user_id)
