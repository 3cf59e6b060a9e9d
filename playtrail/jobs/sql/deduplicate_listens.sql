SELECT user_id, start_time, track_id, min(track_name) AS track_name, count(*) AS copies
FROM complete_history
GROUP BY user_id, start_time, track_id
