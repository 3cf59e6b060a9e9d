SELECT user_id, start_time, track_id, track_name, prev_start, gap_seconds, is_new_session,
    session_id
FROM labelled
WHERE origin = 'history'
