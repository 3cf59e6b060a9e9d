WITH labels AS (
    SELECT lower(trim(artist_name, ' ')) AS artist_key, lower(trim(track_name, ' ')) AS name_key,
        track_id, count(*) AS plays
    FROM history
    WHERE artist_key <> '' AND name_key <> ''
    GROUP BY artist_key, name_key, track_id
)
SELECT artist_key, name_key,
    (sum(plays) FILTER (track_id IS NULL))::BIGINT AS missing_plays,
    count(track_id) AS candidate_ids,
    first(track_id ORDER BY plays DESC, track_id) FILTER (track_id IS NOT NULL) AS track_id
FROM labels
GROUP BY artist_key, name_key
HAVING missing_plays > 0
