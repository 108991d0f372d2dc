SELECT artist_id, artist_name, count(*) AS days_on_top, max(release_date) AS last_on_top,
       (SELECT count(*) FROM ${warehouse.dim_album} WHERE artist_id = chart.artist_id) AS album_count,
       (SELECT count(*) FROM staged_tracks WHERE artist_name = chart.artist_name) AS fact_rows
FROM ${warehouse.daily_top_artists} AS chart
WHERE rank_by_streams = 1 AND release_date IS NOT NULL
GROUP BY artist_id, artist_name
