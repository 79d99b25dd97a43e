SELECT row_id, pairs.user_id, merchant_id,
       count(*) FILTER (seller_id = merchant_id AND time_stamp >= '1104') AS actions_7d,
       count(*) FILTER (seller_id = merchant_id AND time_stamp >= '1012') AS actions_30d,
       count(*) FILTER (seller_id = merchant_id) AS actions_all,
       CAST(DATE '2023-11-11' - min(day) FILTER (seller_id = merchant_id) AS INT)
           AS days_since_first,
       CAST(DATE '2023-11-11' - max(day) FILTER (seller_id = merchant_id) AS INT)
           AS days_since_last,
       actions_all / nullif(count(day), 0) AS attention_share
FROM train_pairs pairs
LEFT JOIN dated_log log ON log.user_id = pairs.user_id AND time_stamp < '1111'
GROUP BY row_id, pairs.user_id, merchant_id
