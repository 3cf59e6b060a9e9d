WITH checked AS (SELECT * FROM top_listens WHERE origin = 'history'),
failures(expectation, column_name, severity, unexpected_count) AS (VALUES
    ('not_null', 'user_id', 'error', (SELECT count(*) - count(user_id) FROM checked)),
    ('not_null', 'start_time', 'error', (SELECT count(*) - count(start_time) FROM checked)),
    ('not_null', 'track_id', 'error', (SELECT count(*) - count(track_id) FROM checked)),
    ('not_null', 'track_name', 'error', (SELECT count(*) - count(track_name) FROM checked)),
    ('not_null', 'session_id', 'error', (SELECT count(*) - count(session_id) FROM checked)),
    ('regex', 'track_id', 'error',
        (SELECT count(*) FROM checked WHERE NOT regexp_matches(track_id, '^.{1,}$'))),
    ('between', 'start_time', 'error',
        (SELECT count(*) FROM checked WHERE start_time NOT BETWEEN '2000-01-01' AND '2030-01-01')),
    ('length', 'track_name', 'error',
        (SELECT count(*) FROM checked WHERE length(track_name) NOT BETWEEN 1 AND 500)),
    ('max_sessions', 'session_id', 'warn',
        (SELECT greatest(count(DISTINCT session_id) - 50, 0) FROM checked))
)
SELECT expectation, column_name, severity, (SELECT count(*) FROM checked) AS element_count,
    unexpected_count, unexpected_count = 0 AS success
FROM failures
