WITH file_profiles AS (
    SELECT fields[1] AS user_id, fields[4] AS country FROM archived_rows WHERE archive = 'profiles'
)
SELECT track_id, track_name, count(*) AS plays, count(DISTINCT user_id) AS distinct_users,
    coalesce(string_agg(DISTINCT country, ',' ORDER BY country), '') AS countries
FROM top_listens LEFT JOIN file_profiles USING (user_id)
WHERE origin = 'files'
GROUP BY track_id, track_name
ORDER BY plays DESC, track_name NULLS FIRST, track_id
LIMIT 10
