WITH user_days AS (
    SELECT user_id, start_time::DATE AS day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM complete_history
    GROUP BY user_id, day
),
dates AS (SELECT DISTINCT day AS listen_date FROM user_days)
SELECT listen_date,
    count(DISTINCT user_id) FILTER (day = listen_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > listen_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_day = listen_date) AS new_users
FROM dates JOIN user_days ON day BETWEEN listen_date - 27 AND listen_date
GROUP BY listen_date
