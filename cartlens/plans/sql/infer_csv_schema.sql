WITH headers AS (
    SELECT file_name, arg_min(fields, line_id) AS header FROM log_fields GROUP BY file_name
), names AS (
    SELECT file_name, generate_subscripts(header, 1) AS field_no, unnest(header) AS column_name
    FROM headers
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS value
    FROM log_fields JOIN headers USING (file_name)
    WHERE fields <> header
), judged AS (
    SELECT *, regexp_full_match(value, '-?[0-9]+') AS whole FROM cells WHERE value <> ''
)
SELECT file_name, CAST(field_no AS INT) AS field_no, column_name,
       CASE WHEN bool_and(whole AND try_cast(value AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
                THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS n_values
FROM names LEFT JOIN judged USING (file_name, field_no)
GROUP BY file_name, field_no, column_name
