-- The log rows with a valid MMdd day, with that day as a date.
SELECT *, CAST(try_strptime('2023' || time_stamp, '%Y%m%d') AS DATE) AS day
FROM user_log
WHERE regexp_full_match(time_stamp, '[0-9]{4}') AND day IS NOT NULL
