SELECT genre, album_name, artist_name, coalesce(sum(stream_count), 0)::BIGINT AS total_streams,
       rank() OVER (PARTITION BY genre ORDER BY total_streams DESC) AS "rank"
FROM staged_tracks
WHERE genre IS NOT NULL AND album_name IS NOT NULL AND artist_name IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY "rank" <= 3
