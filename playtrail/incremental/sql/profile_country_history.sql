WITH versions AS (
    SELECT user_id, changed_at, is_deleted, country FROM edits
    UNION ALL
    SELECT user_id, NULL, false, country FROM user_countries
),
changes AS (
    SELECT *
    FROM versions
    WINDOW timeline AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER timeline
        OR country IS DISTINCT FROM lag(country) OVER timeline
)
SELECT user_id, country, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST) AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
QUALIFY NOT is_deleted
