SELECT year(release_date)::INT AS release_year, count(*) AS row_count,
       min(release_date) AS first_date, max(release_date) AS last_date,
       count(DISTINCT artist_name) AS artists, sum(stream_count)::BIGINT AS total_streams
FROM staged_tracks
GROUP BY ALL
