-- The Mann-Whitney statistic, from mean ranks.
WITH ranked AS (
    SELECT feature, label,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM labelled_values
), names AS (
    SELECT unnest(['age_range', 'gender', 'total_logs', 'unique_item_ids', 'categories',
                   'browse_days', 'one_clicks', 'shopping_carts', 'purchase_times',
                   'favourite_times']) AS feature
)
SELECT feature,
       (sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM names LEFT JOIN ranked USING (feature)
GROUP BY feature
