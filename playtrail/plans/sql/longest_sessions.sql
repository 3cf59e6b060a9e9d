SELECT session_id, tracks_count, session_rank::INT AS session_rank
FROM session_ranks
WHERE origin = 'history' AND session_rank <= 50
