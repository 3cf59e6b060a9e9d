WITH assessed AS (
    SELECT userid, "timestamp", traid, traname, list_filter([
        CASE WHEN user_id IS NULL THEN 'missing_user' END,
        CASE WHEN coalesce("timestamp", '') = '' THEN 'missing_time' END,
        CASE WHEN "timestamp" <> '' AND start_time IS NULL THEN 'bad_time' END,
        CASE WHEN start_time NOT BETWEEN '2000-01-01' AND '2030-01-01' THEN 'time_out_of_range' END,
        CASE WHEN track_id IS NULL THEN 'missing_track_id' END,
        CASE WHEN track_name IS NULL THEN 'missing_track_name' END,
        CASE WHEN length(track_name) > 500 THEN 'long_track_name' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM history
)
SELECT * FROM assessed WHERE len(reasons) > 0
