SELECT session_id, user_id, session_start, session_end, duration_seconds, plays, tracks_count,
    artists_count, first_track_id, last_track_id
FROM session_table
