SELECT DISTINCT
       try_cast(regexp_extract(trim(raw_line, E' \t\r'), '^([0-9]+)(\.0)?$', 1) AS BIGINT)
           AS user_id
FROM skip_user_lines
WHERE user_id IS NOT NULL
