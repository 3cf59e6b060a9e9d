WITH checked AS (SELECT * FROM top_listens WHERE origin = 'history'),
counts(suite, column_name, element_count, filled) AS (
    SELECT 'top_sessions', 'user_id', count(*), count(user_id) FROM checked
    UNION ALL SELECT 'top_sessions', 'track_id', count(*), count(track_id) FROM checked
    UNION ALL SELECT 'top_sessions', 'track_name', count(*), count(track_name) FROM checked
    UNION ALL SELECT 'top_sessions', 'session_id', count(*), count(session_id) FROM checked
    UNION ALL SELECT 'profiles', 'user_id', count(*), count(user_id) FROM profiles
    UNION ALL SELECT 'profiles', 'country', count(*), count(country) FROM profiles
)
SELECT suite, 'not_null' AS expectation, column_name, element_count,
    element_count - filled AS unexpected_count, unexpected_count = 0 AS success
FROM counts
