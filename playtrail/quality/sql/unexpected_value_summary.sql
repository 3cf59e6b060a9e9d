WITH checked AS (
    SELECT 'bad_time' AS check_name, "timestamp" AS bad_value, start_time IS NULL AS offends
    FROM history
    UNION ALL
    SELECT 'time_out_of_range', "timestamp", start_time NOT BETWEEN '2000-01-01' AND '2030-01-01'
    FROM history
    UNION ALL
    SELECT 'long_track_name', traname, length(traname) > 500
    FROM history
),
totals AS (
    SELECT check_name, count(*) FILTER (offends) AS unexpected_count,
        100 * unexpected_count / count(*) AS unexpected_percent
    FROM checked
    WHERE bad_value <> ''
    GROUP BY check_name
),
ranked AS (
    SELECT check_name, bad_value, count(*) AS occurrences,
        row_number() OVER (PARTITION BY check_name ORDER BY occurrences DESC, bad_value)::INT
            AS value_rank
    FROM checked
    WHERE bad_value <> '' AND offends
    GROUP BY check_name, bad_value
)
SELECT * FROM ranked JOIN totals USING (check_name) WHERE value_rank <= 20
