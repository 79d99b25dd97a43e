WITH suspects AS (
    SELECT user_id, true AS suspect FROM burst_days
    UNION
    SELECT unnest([user_a, user_b]), true FROM lookalike_pairs
), counts AS (
    SELECT item_id, count(*) AS reported_count, count(*) - count(suspect) AS cleaned_count
    FROM sale_engagement LEFT JOIN suspects USING (user_id)
    WHERE item_id IS NOT NULL
    GROUP BY item_id
)
SELECT item_id, reported_count,
       row_number() OVER (ORDER BY reported_count DESC, item_id) AS reported_rank,
       cleaned_count,
       if(cleaned_count > 0, row_number() OVER (ORDER BY cleaned_count DESC, item_id), NULL)
           AS cleaned_rank
FROM counts
QUALIFY reported_rank <= 100 OR cleaned_rank <= 100
