WITH limits AS (SELECT unnest([60, 600, 3600, 21600, 86400, 259200, 604800]) AS max_delay_seconds),
delays AS (SELECT (epoch_us(received_at) - epoch_us(start_time)) / 1e6 AS delay FROM complete_feed)
SELECT max_delay_seconds,
    count(*) FILTER (delay BETWEEN 0 AND max_delay_seconds) AS timely,
    count(*) FILTER (delay > max_delay_seconds) AS late,
    count(*) FILTER (delay < 0) AS early,
    timely / nullif(count(delay), 0) AS timely_share
FROM limits LEFT JOIN delays ON true
GROUP BY max_delay_seconds
