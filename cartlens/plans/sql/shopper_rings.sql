WITH RECURSIVE links AS (
    SELECT user_a AS user_id, user_b AS other FROM lookalike_pairs
    UNION ALL
    SELECT user_b, user_a FROM lookalike_pairs
), reachable AS (
    SELECT user_id, user_id AS origin FROM links
    UNION
    SELECT other, origin FROM reachable JOIN links USING (user_id)
)
SELECT user_id, min(origin) AS ring_id, count(*) OVER (PARTITION BY min(origin)) AS ring_size
FROM reachable
GROUP BY user_id
