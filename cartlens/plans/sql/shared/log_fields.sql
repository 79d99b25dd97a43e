-- The delivered log lines as trimmed fields, and those fields as numbers where they are numbers.
SELECT line_id, file_name,
       [trim(f, E' \t\r') FOR f IN string_split(raw_line, ',')] AS fields,
       [try_cast(regexp_extract(f, '^([0-9]+)(\.0)?$', 1) AS BIGINT) FOR f IN fields] AS numbers
FROM user_log_lines
