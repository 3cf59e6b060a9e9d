WITH failures(suite, expectation, column_name, unexpected_count) AS (VALUES
    ('events', 'not_null', 'user_id', (SELECT count(*) - count(user_id) FROM history)),
    ('events', 'not_null', 'start_time', (SELECT count(*) - count(start_time) FROM history)),
    ('events', 'not_null', 'track_id', (SELECT count(*) - count(track_id) FROM history)),
    ('events', 'not_null', 'track_name', (SELECT count(*) - count(track_name) FROM history)),
    ('events', 'regex', 'track_id',
        (SELECT count(*) FROM history WHERE NOT regexp_matches(track_id, '^.{1,}$'))),
    ('events', 'type', 'start_time', 0),
    ('events', 'between', 'start_time',
        (SELECT count(*) FROM history WHERE start_time NOT BETWEEN '2000-01-01' AND '2030-01-01')),
    ('events', 'length', 'track_name',
        (SELECT count(*) FROM history WHERE length(track_name) NOT BETWEEN 1 AND 500)),
    ('profiles', 'not_null', 'user_id', (SELECT count(*) - count(user_id) FROM profiles)),
    ('profiles', 'not_null', 'country', (SELECT count(*) - count(country) FROM profiles))
),
sizes(suite, element_count) AS (VALUES
    ('events', (SELECT count(*) FROM history)),
    ('profiles', (SELECT count(*) FROM profiles))
)
SELECT suite, expectation, column_name, element_count, unexpected_count,
    unexpected_count = 0 AS success
FROM failures JOIN sizes USING (suite)
