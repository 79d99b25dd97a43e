SELECT coalesce(profile.age_range, 0) AS age_range, coalesce(profile.gender, 2) AS gender,
       count(*) AS n_pairs, count(*) FILTER (label = 1) AS repeaters, avg(label) AS repeat_rate,
       avg(label) / (SELECT nullif(avg(label), 0) FROM train_pairs WHERE label IN (0, 1)) AS lift
FROM train_pairs LEFT JOIN single_profiles profile USING (user_id)
WHERE label IN (0, 1)
GROUP BY 1, 2
