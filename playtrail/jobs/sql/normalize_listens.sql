SELECT user_id, start_time, track_id, track_name FROM history WHERE track_id IS NOT NULL
