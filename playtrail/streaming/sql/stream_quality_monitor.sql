WITH assessed AS (
    SELECT date_trunc('hour', received_at) AS hour_start, [
        user_id IS NULL,
        start_time IS NULL,
        start_time NOT BETWEEN '2000-01-01' AND '2030-01-01',
        track_id IS NULL,
        track_name IS NULL OR length(track_name) > 500,
        start_time < received_at - INTERVAL 24 HOURS,
        start_time > received_at
    ] AS faults
    FROM feed
)
SELECT hour_start,
    count(*) AS deliveries,
    count(*) FILTER (faults[1]) AS missing_user,
    count(*) FILTER (faults[2]) AS missing_time,
    count(*) FILTER (faults[3]) AS time_out_of_range,
    count(*) FILTER (faults[4]) AS missing_track_id,
    count(*) FILTER (faults[5]) AS bad_track_name,
    count(*) FILTER (faults[6]) AS late,
    count(*) FILTER (faults[7]) AS early,
    count(*) FILTER (list_contains(faults, true)) / count(*) AS fault_share
FROM assessed
GROUP BY hour_start
