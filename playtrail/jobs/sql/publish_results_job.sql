SELECT count(*) AS song_count,
    sum(plays)::BIGINT AS total_plays,
    avg(plays) AS avg_plays_per_song,
    max(plays) AS max_plays,
    min(plays) AS min_plays,
    avg(distinct_users) AS avg_users_per_song,
    coalesce(list(track_id ORDER BY plays DESC, track_name NULLS FIRST, track_id)[:5], [])
        AS top_five
FROM main_chart
