WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY track_id, track_name, user_id) AS user_plays
    FROM top_listens LEFT JOIN profiles USING (user_id)
    WHERE origin = 'history'
)
SELECT track_id, track_name,
    count(*) AS plays,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_id) AS distinct_users,
    first(user_id ORDER BY user_plays DESC, user_id NULLS FIRST) AS top_user_id,
    max(user_plays) / count(*) AS top_user_share,
    row_number() OVER (ORDER BY plays DESC, track_name NULLS FIRST, track_id)::INT AS song_rank
FROM heard
GROUP BY track_id, track_name
QUALIFY song_rank <= 10
