WITH tracks AS (SELECT *, year(release_date)::INT AS release_year FROM staged_tracks)
SELECT grouping(release_year, genre, country)::INT AS rolled_up, release_year, genre, country,
       count(*) AS row_count, sum(stream_count)::BIGINT AS total_streams,
       count(DISTINCT track_id) AS unique_tracks, count(DISTINCT artist_name) AS unique_artists
FROM tracks
GROUP BY CUBE (release_year, genre, country)
HAVING count(*) > 0
