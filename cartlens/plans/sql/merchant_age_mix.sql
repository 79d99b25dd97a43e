WITH banded AS (
    SELECT seller_id, user_id, age_range
    FROM user_log JOIN user_info USING (user_id)
    WHERE action_type = 2 AND seller_id IS NOT NULL AND age_range BETWEEN 1 AND 8
), marketplace AS (
    SELECT age_range, count(DISTINCT user_id) / sum(count(DISTINCT user_id)) OVER () AS usual
    FROM banded GROUP BY age_range
), mix AS (
    SELECT seller_id, age_range, count(DISTINCT user_id) AS num,
           num / sum(num) OVER (PARTITION BY seller_id) AS ratio
    FROM banded GROUP BY seller_id, age_range
)
SELECT mix.*, ratio / usual AS affinity FROM mix JOIN marketplace USING (age_range)
