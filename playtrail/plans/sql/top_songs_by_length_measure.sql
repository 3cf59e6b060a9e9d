WITH measured AS (
    SELECT session_id,
        unnest(['tracks', 'plays', 'duration']) AS length_measure,
        unnest([tracks_count, plays, duration_seconds]) AS size
    FROM session_table
),
longest AS (
    SELECT length_measure, session_id
    FROM measured
    QUALIFY row_number() OVER (PARTITION BY length_measure ORDER BY size DESC, session_id) <= 50
)
SELECT length_measure, track_id, track_name, count(*) AS plays,
    count(DISTINCT user_id) AS distinct_users,
    row_number() OVER (
        PARTITION BY length_measure ORDER BY plays DESC, track_name NULLS FIRST, track_id
    )::INT AS song_rank
FROM session_listens JOIN longest USING (session_id)
GROUP BY length_measure, track_id, track_name
QUALIFY song_rank <= 10
