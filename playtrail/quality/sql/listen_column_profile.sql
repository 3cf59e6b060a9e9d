WITH names AS (
    SELECT unnest(['userid', 'timestamp', 'artid', 'artname', 'traid', 'traname']) AS column_name
),
cells AS (
    SELECT unnest(['userid', 'timestamp', 'artid', 'artname', 'traid', 'traname']) AS column_name,
        unnest([userid, "timestamp", artid, artname, traid, traname]) AS cell
    FROM listens
),
heaviest AS (
    SELECT column_name, cell AS top_value, count(*) AS top_count
    FROM cells
    WHERE cell <> ''
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, cell) = 1
),
totals AS (
    SELECT column_name,
        count(cells.column_name) AS row_count,
        row_count - count(cell) AS null_count,
        count(*) FILTER (cell = '') AS empty_count,
        count(DISTINCT nullif(cell, '')) AS distinct_count,
        min(length(nullif(cell, '')))::INT AS min_length,
        max(length(nullif(cell, '')))::INT AS max_length
    FROM names LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT * FROM totals LEFT JOIN heaviest USING (column_name)
