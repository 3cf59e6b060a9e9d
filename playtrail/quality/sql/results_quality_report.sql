WITH songs AS (
    SELECT track_id, track_name, count(*) AS plays, count(DISTINCT user_id) AS distinct_users,
        row_number() OVER (ORDER BY plays DESC, track_name NULLS FIRST, track_id) AS song_rank
    FROM history
    WHERE track_id IS NOT NULL
    GROUP BY track_id, track_name
),
checks(expectation, column_name) AS (VALUES
    ('not_null', 'track_id'), ('not_null', 'track_name'),
    ('not_null', 'plays'), ('not_null', 'distinct_users'),
    ('type', 'plays'), ('type', 'distinct_users'),
    ('min', 'plays'), ('min', 'distinct_users'),
    ('length', 'track_id'), ('length', 'track_name')
),
scoped AS (
    SELECT unnest(['all', 'top']) AS scope, * FROM checks
    UNION ALL
    SELECT 'top', 'row_count', '*'
)
SELECT scope, expectation, column_name, count(song_rank) AS element_count,
    CASE expectation || ' ' || column_name
        WHEN 'not_null track_name' THEN count(song_rank) - count(track_name)
        WHEN 'min distinct_users' THEN count(*) FILTER (distinct_users < 1)
        WHEN 'length track_name' THEN count(*) FILTER (length(track_name) > 500)
        WHEN 'row_count *' THEN 10 - count(song_rank)
        ELSE 0
    END AS unexpected_count,
    unexpected_count = 0 AS success
FROM scoped LEFT JOIN songs ON scope = 'all' OR song_rank <= 10
GROUP BY scope, expectation, column_name
