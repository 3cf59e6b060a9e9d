-- The intermediate tables that the SQL definitions build on.
WITH archived_lines AS NOT MATERIALIZED (
    SELECT 'listens' AS archive, line_no, line_text FROM listen_lines
    UNION ALL
    SELECT 'profiles', line_no, line_text FROM profile_lines
),
-- With a tab put before the line, each field is a tab and then quoted or plain text.
archived_rows AS NOT MATERIALIZED (
    SELECT archive, list_transform(
        regexp_extract_all(chr(9) || line_text, '\t("(?:\\"|[^"])*"?|[^\t]*)', 1),
        lambda field: nullif(CASE
            WHEN starts_with(field, '"')
            THEN replace(regexp_extract(field, '^"((?:\\"|[^"])*)', 1), '\"', '"')
            ELSE field
        END, '')
    ) AS fields
    FROM archived_lines
    WHERE line_no <> 1 AND NOT regexp_full_match(line_text, '[ \t]*')
),
raw_listens AS NOT MATERIALIZED (
    SELECT 'history' AS origin, NULL::BIGINT AS delivery_id, NULL::TIMESTAMP AS received_at,
        userid, "timestamp", artid, artname, traid, traname
    FROM listens
    UNION ALL
    SELECT 'feed', delivery_id, received_at, userid, "timestamp", artid, artname, traid, traname
    FROM listen_feed
    UNION ALL
    SELECT 'files', NULL, NULL, fields[1], fields[2], fields[3], fields[4], fields[5], fields[6]
    FROM archived_rows
    WHERE archive = 'listens'
),
typed AS NOT MATERIALIZED (
    SELECT *,
        nullif(userid, '') AS user_id,
        CASE
            WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}Z')
                AND NOT starts_with("timestamp", '0000')
            THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ')
        END AS start_time,
        nullif(artid, '') AS artist_id,
        nullif(artname, '') AS artist_name,
        nullif(traid, '') AS track_id,
        nullif(traname, '') AS track_name
    FROM raw_listens
),
history AS (SELECT * FROM typed WHERE origin = 'history'),
feed AS (SELECT * FROM typed WHERE origin = 'feed'),
complete_history AS (
    SELECT * FROM history
    WHERE user_id IS NOT NULL AND start_time IS NOT NULL AND track_id IS NOT NULL
),
complete_feed AS (
    SELECT * FROM feed
    WHERE user_id IS NOT NULL AND start_time IS NOT NULL AND track_id IS NOT NULL
),
timely_feed AS (
    SELECT * FROM complete_feed
    WHERE received_at BETWEEN start_time AND start_time + INTERVAL 24 HOURS
),
profiles AS (
    SELECT nullif(userid, '') AS user_id, nullif(country, '') AS country FROM user_profiles
),
user_countries AS (
    SELECT user_id, min(country) AS country FROM profiles WHERE user_id IS NOT NULL GROUP BY user_id
),
-- The profile update that counts for each user and instant.
edits AS (
    SELECT userid AS user_id, changed_at, is_deleted,
        CASE WHEN NOT is_deleted THEN nullif(country, '') END AS country
    FROM profile_updates
    WHERE userid <> ''
    QUALIFY row_number() OVER (PARTITION BY userid, changed_at ORDER BY update_id DESC) = 1
),

-- Sessions of all listens with a track id, even those without a user or a time.
ordered AS NOT MATERIALIZED (
    SELECT *, row_number() OVER timeline AS position, lag(start_time) OVER timeline AS prev_start
    FROM typed
    WHERE track_id IS NOT NULL
    WINDOW timeline AS (
        PARTITION BY origin, user_id
        ORDER BY start_time NULLS FIRST, track_id, track_name NULLS FIRST
    )
),
paused AS NOT MATERIALIZED (
    SELECT *,
        date_diff('second', prev_start, start_time) AS gap_seconds,
        coalesce(gap_seconds > 1200, true) AS is_new_session
    FROM ordered
),
labelled AS NOT MATERIALIZED (
    SELECT *, concat_ws(':', user_id, count(*) FILTER (is_new_session) OVER (
        PARTITION BY origin, user_id ORDER BY position
    )) AS session_id
    FROM paused
),
session_ranks AS NOT MATERIALIZED (
    SELECT origin, session_id, count(DISTINCT track_id) AS tracks_count,
        row_number() OVER (PARTITION BY origin ORDER BY tracks_count DESC, session_id)
            AS session_rank
    FROM labelled
    GROUP BY origin, session_id
),
top_listens AS NOT MATERIALIZED (
    SELECT * FROM labelled JOIN session_ranks USING (origin, session_id) WHERE session_rank <= 50
),
main_chart AS (
    SELECT track_id, track_name, count(*) AS plays, count(DISTINCT user_id) AS distinct_users,
        coalesce(string_agg(DISTINCT country, ',' ORDER BY country), '') AS countries
    FROM top_listens LEFT JOIN profiles USING (user_id)
    WHERE origin = 'history'
    GROUP BY track_id, track_name
    ORDER BY plays DESC, track_name NULLS FIRST, track_id
    LIMIT 10
),

-- Sessions of the history's listens that have a user, a time and a track id.
sequenced AS (
    SELECT *,
        row_number() OVER timeline AS position,
        date_diff('second', lag(start_time) OVER timeline, start_time) AS gap_seconds
    FROM complete_history
    WINDOW timeline AS (PARTITION BY user_id ORDER BY start_time, track_id)
),
session_listens AS (
    SELECT *, user_id || ':' || (1 + count(*) FILTER (gap_seconds > 1200) OVER (
        PARTITION BY user_id ORDER BY position
    )) AS session_id
    FROM sequenced
),
session_steps AS (
    SELECT *,
        row_number() OVER session AS step,
        lead(track_id) OVER session AS next_track_id,
        lead(gap_seconds) OVER session AS next_gap_seconds
    FROM session_listens
    WINDOW session AS (PARTITION BY session_id ORDER BY position)
),
session_table AS (
    SELECT session_id, user_id,
        min(start_time) AS session_start,
        max(start_time) AS session_end,
        date_diff('second', min(start_time), max(start_time)) AS duration_seconds,
        count(*) AS plays,
        count(DISTINCT track_id) AS tracks_count,
        count(DISTINCT artist_id) AS artists_count,
        arg_min(track_id, position) AS first_track_id,
        arg_max(track_id, position) AS last_track_id
    FROM session_listens
    GROUP BY session_id, user_id
)
