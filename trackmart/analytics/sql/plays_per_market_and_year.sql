SELECT country, year(release_date)::INT AS release_year, sum(stream_count)::BIGINT AS total_streams
FROM staged_tracks
GROUP BY ALL
