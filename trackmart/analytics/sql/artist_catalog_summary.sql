WITH tracks AS (
    SELECT *, coalesce(sum(stream_count) OVER (PARTITION BY artist_name, genre), 0) AS genre_plays,
           coalesce(sum(stream_count) OVER (PARTITION BY artist_name, track_id), 0) AS track_plays
    FROM staged_tracks
    WHERE artist_name IS NOT NULL
)
SELECT artist_name, count(DISTINCT track_id) AS track_count, count(DISTINCT album_name) AS album_count,
       count(DISTINCT country) AS country_reach,
       min(release_date) AS first_release, max(release_date) AS last_release,
       coalesce(sum(stream_count), 0)::BIGINT AS total_streams,
       first(genre ORDER BY genre IS NULL, genre_plays DESC, genre) AS main_genre,
       first(track_id ORDER BY track_id IS NULL, track_plays DESC, track_id) AS top_track_id,
       (max(track_plays) FILTER (track_id IS NOT NULL))::BIGINT AS top_track_streams
FROM tracks
GROUP BY ALL
