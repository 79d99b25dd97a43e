-- The delivered log lines as typed rows, without headers and blank lines.
WITH padded AS (
    SELECT *, if(length(fields[6]) = 3, '0' || fields[6], fields[6]) AS mmdd
    FROM log_fields
    WHERE fields <> [''] AND fields[1] <> 'user_id'
)
SELECT line_id, numbers[1] AS user_id, numbers[2] AS item_id, numbers[3] AS cat_id,
       numbers[4] AS seller_id, numbers[5] AS brand_id,
       CASE WHEN regexp_full_match(mmdd, '[0-9]{4}')
             AND try_strptime('2023' || mmdd, '%Y%m%d') IS NOT NULL THEN mmdd END AS time_stamp,
       try_cast(numbers[7] AS INTEGER) AS action_type,
       len(fields) <> 7 OR len([f FOR f IN fields IF f <> '']) >
           list_count([user_id, item_id, cat_id, seller_id, brand_id, action_type])
           + list_count([time_stamp]) AS damaged
FROM padded
