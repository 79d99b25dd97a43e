WITH latest AS (
    SELECT * FROM typed_profile_lines
    WHERE user_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
)
SELECT user_id, latest.age_range, latest.gender,
       CASE WHEN stored.user_id IS NULL THEN 'inserted'
            WHEN latest.age_range IS DISTINCT FROM stored.age_range
              OR latest.gender IS DISTINCT FROM stored.gender THEN 'updated'
            ELSE 'unchanged' END AS status
FROM latest LEFT JOIN single_profiles stored USING (user_id)
UNION ALL
SELECT *, 'unchanged' FROM single_profiles ANTI JOIN latest USING (user_id)
