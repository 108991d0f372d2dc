SELECT country, genre, track_id, sum(stream_count)::BIGINT AS total_streams,
       rank() OVER (PARTITION BY country, genre ORDER BY total_streams DESC) AS "rank"
FROM staged_tracks
WHERE country IS NOT NULL AND genre IS NOT NULL AND track_id IS NOT NULL AND stream_count IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY "rank" <= 5
