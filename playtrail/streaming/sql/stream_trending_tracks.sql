WITH windowed AS (
    SELECT track_id,
        time_bucket(INTERVAL 6 HOURS, start_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT user_id, start_time, track_id FROM timely_feed)
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, track_id)::INT
        AS track_rank,
    track_id, count(*) AS plays
FROM windowed
GROUP BY window_start, track_id
QUALIFY track_rank <= 10
