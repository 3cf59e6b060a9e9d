WITH deciding AS (
    SELECT * FROM edits QUALIFY changed_at = max(changed_at) OVER (PARTITION BY user_id)
)
SELECT user_id, country, changed_at FROM deciding WHERE NOT is_deleted
UNION ALL
SELECT user_id, country, NULL FROM user_countries ANTI JOIN deciding USING (user_id)
