WITH swept AS (SELECT *, unnest([5, 10, 20, 30, 60]) AS gap_minutes FROM sequenced),
in_sessions AS (
    SELECT *, user_id || ':' || (1 + count(*) FILTER (gap_seconds > 60 * gap_minutes) OVER (
        PARTITION BY gap_minutes, user_id ORDER BY position
    )) AS session_id
    FROM swept
),
lengths AS (
    SELECT gap_minutes, session_id, count(*) AS plays, count(DISTINCT track_id) AS tracks_count,
        row_number() OVER (PARTITION BY gap_minutes ORDER BY tracks_count DESC, session_id)
            AS session_rank
    FROM in_sessions
    GROUP BY gap_minutes, session_id
),
songs AS (
    SELECT gap_minutes, track_id, track_name, count(*) AS song_plays
    FROM in_sessions JOIN lengths USING (gap_minutes, session_id)
    WHERE session_rank <= 50
    GROUP BY gap_minutes, track_id, track_name
),
charts AS (
    SELECT gap_minutes,
        list(track_id ORDER BY song_plays DESC, track_name NULLS FIRST, track_id)[:10]
            AS top_track_ids
    FROM songs
    GROUP BY gap_minutes
),
totals AS (
    SELECT gap_minutes, count(*) AS sessions, count(*) FILTER (plays = 1) AS single_play_sessions,
        avg(plays) AS avg_plays, max(tracks_count) AS max_tracks_count
    FROM lengths
    GROUP BY gap_minutes
)
SELECT * FROM totals JOIN charts USING (gap_minutes)
