SELECT numbers[2] AS item_id, count(*) AS count
FROM log_fields
WHERE fields[6] = '1111' AND numbers[2] IS NOT NULL AND try_cast(numbers[7] AS INTEGER) <> 0
GROUP BY item_id
ORDER BY count DESC, item_id
LIMIT 100
