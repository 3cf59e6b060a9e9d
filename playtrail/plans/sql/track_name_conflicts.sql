WITH names AS (
    SELECT track_id, track_name, count(*) AS name_plays
    FROM history
    WHERE track_id IS NOT NULL AND track_name IS NOT NULL
    GROUP BY track_id, track_name
)
SELECT track_id,
    count(*) AS name_count,
    sum(name_plays)::BIGINT AS plays,
    first(track_name ORDER BY name_plays DESC, track_name) AS main_name,
    plays - max(name_plays) AS stray_plays
FROM names
GROUP BY track_id
HAVING count(*) > 1
