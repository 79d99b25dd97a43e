-- The delivered profile lines as typed rows, without headers and blank lines.
WITH split AS (
    SELECT line_id, [trim(f, E' \t\r') FOR f IN string_split(raw_line, ',')] AS fields,
           [try_cast(regexp_extract(f, '^([0-9]+)(\.0)?$', 1) AS BIGINT) FOR f IN fields]
               AS numbers,
           try_cast(numbers[2] AS INTEGER) AS age_code,
           try_cast(numbers[3] AS INTEGER) AS gender_code
    FROM user_info_lines
)
SELECT line_id, numbers[1] AS user_id,
       nullif(age_code, 0) AS age_range, nullif(gender_code, 2) AS gender,
       len(fields) <> 3 OR len([f FOR f IN fields IF f <> '']) >
           list_count([user_id, age_code, gender_code]) AS damaged
FROM split
WHERE fields <> [''] AND fields[1] <> 'user_id'
