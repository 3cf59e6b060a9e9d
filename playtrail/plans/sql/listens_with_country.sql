SELECT user_id, start_time, track_id, track_name, country
FROM history LEFT JOIN profiles USING (user_id)
WHERE track_id IS NOT NULL
