WITH moments AS (
    SELECT session_start AS moment, count(*) AS started FROM session_table GROUP BY session_start
),
loads AS (
    SELECT moment, started, count(*) AS open_sessions
    FROM moments JOIN session_table ON moment BETWEEN session_start AND session_end
    GROUP BY moment, started
)
SELECT moment::DATE AS session_date,
    sum(started)::BIGINT AS sessions_started,
    max(open_sessions) AS peak_open,
    first(moment ORDER BY open_sessions DESC, moment) AS peak_time
FROM loads
GROUP BY session_date
