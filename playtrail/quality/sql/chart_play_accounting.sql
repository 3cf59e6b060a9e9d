WITH heard AS (SELECT * FROM top_listens WHERE origin = 'history')
SELECT 1 AS step_no, 'exported' AS step, count(*) AS plays FROM history
UNION ALL SELECT 2, 'with_track_id', count(track_id) FROM history
UNION ALL SELECT 3, 'in_top_sessions', count(*) FROM heard
UNION ALL SELECT 4, 'with_profiles', count(*) FROM heard LEFT JOIN profiles USING (user_id)
UNION ALL SELECT 5, 'on_chart', coalesce(sum(plays), 0)::BIGINT FROM main_chart
