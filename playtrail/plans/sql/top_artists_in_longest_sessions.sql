WITH longest AS (
    SELECT session_id FROM session_table ORDER BY tracks_count DESC, session_id LIMIT 50
),
heard AS (SELECT * FROM session_listens JOIN longest USING (session_id)),
chart AS (
    SELECT artist_id, count(*) AS plays, count(DISTINCT session_id) AS sessions,
        row_number() OVER (ORDER BY plays DESC, artist_id)::INT AS artist_rank
    FROM heard
    WHERE artist_id IS NOT NULL
    GROUP BY artist_id
),
names AS (
    SELECT artist_id, artist_name
    FROM heard
    WHERE artist_name IS NOT NULL
    GROUP BY artist_id, artist_name
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
),
overall AS (
    SELECT artist_id, count(*) / sum(count(*)) OVER () AS share
    FROM session_listens
    GROUP BY artist_id
)
SELECT artist_id, artist_name, plays, sessions, artist_rank,
    plays / (SELECT count(*) FROM heard) / share AS lift
FROM chart JOIN overall USING (artist_id) LEFT JOIN names USING (artist_id)
WHERE artist_rank <= 10
