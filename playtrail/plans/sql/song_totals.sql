SELECT track_id, track_name, count(*) AS plays, count(DISTINCT user_id) AS distinct_users,
    coalesce(string_agg(DISTINCT country, ',' ORDER BY country), '') AS countries
FROM history LEFT JOIN profiles USING (user_id)
WHERE track_id IS NOT NULL
GROUP BY track_id, track_name
