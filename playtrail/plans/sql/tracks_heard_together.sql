WITH held AS (
    SELECT session_id, track_id, count(*) OVER (PARTITION BY track_id) AS sessions
    FROM session_listens
    GROUP BY session_id, track_id
)
SELECT a.track_id AS track_a, b.track_id AS track_b,
    count(*) AS sessions_together,
    a.sessions AS sessions_a,
    b.sessions AS sessions_b,
    count(*) * (SELECT count(*) FROM session_table) / (a.sessions * b.sessions) AS lift
FROM held AS a JOIN held AS b ON a.session_id = b.session_id AND a.track_id < b.track_id
GROUP BY a.track_id, b.track_id, a.sessions, b.sessions
HAVING count(*) >= 5
