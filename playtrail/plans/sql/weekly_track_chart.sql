WITH charts AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, track_id,
        count(DISTINCT user_id) AS distinct_users, count(*) AS plays,
        row_number() OVER (
            PARTITION BY week_start ORDER BY distinct_users DESC, plays DESC, track_id
        )::INT AS chart_rank
    FROM complete_history
    GROUP BY week_start, track_id
    QUALIFY chart_rank <= 100
)
SELECT this.week_start, this.chart_rank, this.track_id, this.distinct_users, this.plays,
    earlier.chart_rank AS previous_rank,
    count(*) OVER (PARTITION BY this.track_id ORDER BY this.week_start) AS weeks_on_chart
FROM charts AS this
LEFT JOIN charts AS earlier
    ON earlier.track_id = this.track_id AND earlier.week_start = this.week_start - 7
