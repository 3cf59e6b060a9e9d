SELECT date_trunc('hour', start_time) AS hour_start, country, count(*) AS plays,
    count(DISTINCT user_id) AS distinct_users
FROM timely_feed LEFT JOIN user_countries USING (user_id)
GROUP BY hour_start, country
