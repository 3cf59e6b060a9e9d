SELECT track_id,
    count(*) AS plays,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (step = 1) AS opens,
    count(*) FILTER (next_track_id IS NULL) AS closes,
    count(*) FILTER (next_track_id <> track_id AND next_gap_seconds < 30) AS skips,
    count(*) FILTER (next_track_id = track_id) AS replays
FROM session_steps
GROUP BY track_id
