SELECT session_id, tracks_count, session_rank FROM session_ranks WHERE origin = 'history'
