WITH floored AS (
    SELECT event_id, user_id, ts, floor(epoch_us(ts) / 1000000) AS second
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
spaced AS (
    SELECT *, second - lag(second) OVER (PARTITION BY user_id ORDER BY second) AS pause FROM floored
)
SELECT event_id, user_id, ts, user_id || ':' || (1 + count(*) FILTER (pause > 21600) OVER (
    PARTITION BY user_id ORDER BY second
)) AS session_id
FROM spaced
