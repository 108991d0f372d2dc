SELECT year(release_date)::INT AS release_year,
       coalesce(sum(stream_count), 0)::BIGINT AS staging_total, staging_total AS fact_total,
       coalesce(sum(stream_count) FILTER (artist_name IS NOT NULL), 0)::BIGINT AS daily_total,
       coalesce(sum(stream_count) FILTER (genre IS NOT NULL), 0)::BIGINT AS monthly_total,
       coalesce(sum(stream_count) FILTER (artist_name IS NULL), 0)::BIGINT AS no_artist_total,
       coalesce(sum(stream_count) FILTER (genre IS NULL), 0)::BIGINT AS no_genre_total
FROM staged_tracks
GROUP BY 1
