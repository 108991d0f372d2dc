-- The daily mart of the including statement's `tracks`. Means are rounded in whole numbers.
WITH artist_days AS (
    SELECT release_date, artist_name, sum(stream_count)::BIGINT AS total_streams,
           sum(popularity) AS points, nullif(count(popularity), 0) AS rated,
           count(DISTINCT track_id) AS track_count, count(DISTINCT country) AS country_reach
    FROM tracks
    WHERE artist_name IS NOT NULL
    GROUP BY ALL
)
SELECT release_date, artist_name, md5(artist_name) AS artist_id, total_streams,
       try_cast((200 * points + sign(points) * rated) // (2 * rated) * 0.01 AS DECIMAL(5, 2))
           AS avg_popularity,
       track_count, country_reach,
       rank() OVER (PARTITION BY release_date ORDER BY total_streams DESC NULLS FIRST)
           AS rank_by_streams
FROM artist_days
