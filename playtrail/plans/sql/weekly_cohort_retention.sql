WITH user_weeks AS (
    SELECT user_id, date_trunc('week', session_start)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM session_table
    GROUP BY user_id, week
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM user_weeks GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_users,
    count(*) AS active_users, count(*) / cohort_users AS retention
FROM user_weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
