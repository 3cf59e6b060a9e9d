SELECT user_id, start_time, artist_name, track_id, track_name FROM history
