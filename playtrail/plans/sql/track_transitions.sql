SELECT track_id AS from_track_id, next_track_id AS to_track_id,
    count(*) AS transitions,
    count(DISTINCT user_id) AS distinct_users,
    count(*) / sum(count(*)) OVER (PARTITION BY track_id) AS probability
FROM session_steps
WHERE next_track_id IS NOT NULL
GROUP BY track_id, next_track_id
