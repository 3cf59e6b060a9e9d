WITH rates AS (
    SELECT user_id, start_time, count(*) OVER (
        PARTITION BY user_id ORDER BY start_time
        RANGE BETWEEN INTERVAL 3599 SECONDS PRECEDING AND CURRENT ROW
    ) AS hour_plays
    FROM complete_history
)
SELECT user_id,
    max(hour_plays) AS peak_plays,
    first(start_time ORDER BY hour_plays DESC, start_time) AS peak_time,
    count(*) FILTER (hour_plays > 30) AS dense_plays,
    dense_plays > 0 AS is_flagged
FROM rates
GROUP BY user_id
