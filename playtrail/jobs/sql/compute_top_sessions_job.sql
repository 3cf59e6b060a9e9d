SELECT session_id, user_id, start_time, track_id, track_name, tracks_count
FROM top_listens
WHERE origin = 'history'
