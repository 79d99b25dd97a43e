WITH rankings AS (
    SELECT 'items' AS report, item_id AS entry FROM sale_engagement
    UNION ALL
    SELECT 'young_merchants', seller_id
    FROM sale_engagement JOIN user_info USING (user_id) WHERE age_range IN (1, 2, 3)
), shares AS (
    SELECT 'gender' AS report, gender AS entry
    FROM sale_purchases JOIN user_info USING (user_id) WHERE gender IN (0, 1)
    UNION ALL
    SELECT 'age', age_range
    FROM sale_purchases JOIN user_info USING (user_id) WHERE age_range BETWEEN 1 AND 8
)
SELECT report,
       CAST(row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, entry) AS INT)
           AS line_no,
       entry, count(*) AS count, CAST(NULL AS DOUBLE) AS ratio
FROM rankings WHERE entry IS NOT NULL GROUP BY report, entry QUALIFY line_no <= 100
UNION ALL
SELECT report, CAST(row_number() OVER (PARTITION BY report ORDER BY entry) AS INT),
       entry, count(*), count(*) / sum(count(*)) OVER (PARTITION BY report)
FROM shares GROUP BY report, entry
