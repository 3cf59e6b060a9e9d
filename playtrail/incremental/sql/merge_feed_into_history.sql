WITH merged AS (
    SELECT start_time, bool_or(origin = 'history') AS was_stored,
        count(*) FILTER (origin = 'feed') AS deliveries
    FROM (SELECT * FROM complete_history UNION ALL SELECT * FROM complete_feed)
    GROUP BY user_id, start_time, track_id
)
SELECT start_time::DATE AS listen_date,
    count(*) FILTER (was_stored) AS history_plays,
    count(*) FILTER (NOT was_stored) AS added_plays,
    count(*) AS total_plays,
    sum(deliveries)::BIGINT - added_plays AS ignored_deliveries
FROM merged
GROUP BY listen_date
