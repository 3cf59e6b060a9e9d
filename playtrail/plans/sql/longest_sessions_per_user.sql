WITH favourites AS (
    SELECT session_id, track_id AS top_track_id
    FROM session_listens
    GROUP BY session_id, track_id
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY count(*) DESC, track_id) = 1
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY tracks_count DESC, session_id)::INT
        AS session_rank,
    session_id, session_start, tracks_count, top_track_id
FROM session_table JOIN favourites USING (session_id)
QUALIFY session_rank <= 3
