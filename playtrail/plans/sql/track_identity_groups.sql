WITH RECURSIVE labels AS (
    SELECT DISTINCT track_id,
        lower(trim(artist_name, ' ')) AS artist_key, lower(trim(track_name, ' ')) AS name_key
    FROM history
    WHERE track_id IS NOT NULL AND artist_key <> '' AND name_key <> ''
),
links AS (
    SELECT DISTINCT one.track_id AS reached, other.track_id AS neighbour
    FROM labels AS one JOIN labels AS other USING (artist_key, name_key)
),
tracks AS (
    SELECT track_id, count(*) AS plays FROM history WHERE track_id IS NOT NULL GROUP BY track_id
),
reach(track_id, reached) AS (
    SELECT track_id, track_id FROM tracks
    UNION
    SELECT track_id, neighbour FROM reach JOIN links USING (reached)
),
members AS (SELECT track_id, min(reached) AS group_id FROM reach GROUP BY track_id)
SELECT track_id, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    (sum(plays) OVER (PARTITION BY group_id))::BIGINT AS group_plays
FROM members JOIN tracks USING (track_id)
