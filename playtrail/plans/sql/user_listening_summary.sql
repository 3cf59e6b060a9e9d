WITH days AS (
    SELECT user_id, start_time::DATE AS day,
        day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS streak
    FROM complete_history
    GROUP BY user_id, day
),
streaks AS (
    SELECT DISTINCT user_id, max(count(*)) OVER (PARTITION BY user_id) AS longest_streak_days
    FROM days
    GROUP BY user_id, streak
),
favourites AS (
    SELECT user_id, track_id AS top_track_id
    FROM complete_history
    GROUP BY user_id, track_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_id) = 1
),
totals AS (
    SELECT user_id,
        count(*) AS plays,
        count(DISTINCT session_id) AS sessions,
        count(DISTINCT track_id) AS distinct_tracks,
        min(start_time) AS first_listen,
        max(start_time) AS last_listen,
        count(DISTINCT start_time::DATE) AS active_days
    FROM session_listens
    GROUP BY user_id
)
SELECT * FROM totals JOIN streaks USING (user_id) JOIN favourites USING (user_id)
