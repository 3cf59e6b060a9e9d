WITH longest AS (
    SELECT country, session_id
    FROM session_table LEFT JOIN user_countries USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY tracks_count DESC, session_id) <= 50
)
SELECT country, track_id, track_name, count(*) AS plays, count(DISTINCT user_id) AS distinct_users,
    row_number() OVER (
        PARTITION BY country ORDER BY plays DESC, track_name NULLS FIRST, track_id
    )::INT AS song_rank
FROM session_listens JOIN longest USING (session_id)
GROUP BY country, track_id, track_name
QUALIFY song_rank <= 10
