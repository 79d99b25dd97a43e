-- Frequent sets grow by one larger category at a time, each with the users who hold it.
WITH RECURSIVE owned AS (
    SELECT DISTINCT user_id, cat_id
    FROM user_log
    WHERE action_type = 2 AND user_id IS NOT NULL AND cat_id IS NOT NULL
), everyone AS (
    SELECT count(DISTINCT user_id) AS users FROM owned
), holders AS (
    SELECT DISTINCT user_id, CAST([] AS BIGINT[]) AS categories FROM owned
    UNION ALL
    SELECT user_id, list_append(categories, cat_id)
    FROM holders JOIN owned USING (user_id)
    WHERE len(categories) = 0 OR cat_id > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, cat_id)
        >= (SELECT greatest(5, users / 200) FROM everyone)
)
SELECT array_to_string(categories, ',') AS cat_ids, CAST(len(categories) AS INT) AS set_size,
       count(*) AS buyers, count(*) / (SELECT users FROM everyone) AS support
FROM holders
WHERE len(categories) > 0
GROUP BY categories
