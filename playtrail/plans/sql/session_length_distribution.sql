SELECT tracks_count,
    count(*) AS sessions,
    sum(plays)::BIGINT AS plays,
    count(DISTINCT user_id) AS distinct_users,
    median(duration_seconds)::DOUBLE AS median_seconds,
    sum(count(*)) OVER (ORDER BY tracks_count) / sum(count(*)) OVER () AS cumulative_share
FROM session_table
GROUP BY tracks_count
