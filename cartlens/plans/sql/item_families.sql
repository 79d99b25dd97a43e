-- Every item keeps taking the smallest label of its neighbours until nothing changes.
WITH RECURSIVE links AS (
    SELECT item_a AS item_id, item_b AS neighbour FROM basket_pairs
    UNION ALL
    SELECT item_b, item_a FROM basket_pairs
), labels(item_id, family_id) USING KEY (item_id) AS (
    SELECT DISTINCT item_id, item_id FROM links
    UNION ALL
    SELECT links.neighbour, min(changed.family_id)
    FROM labels changed
    JOIN links USING (item_id)
    JOIN recurring.labels known ON known.item_id = links.neighbour
    WHERE changed.family_id < known.family_id
    GROUP BY links.neighbour
)
SELECT item_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size FROM labels
