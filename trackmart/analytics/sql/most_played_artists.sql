SELECT artist_name, coalesce(sum(stream_count), 0)::BIGINT AS total_streams
FROM staged_tracks
WHERE artist_name IS NOT NULL
GROUP BY artist_name
ORDER BY total_streams DESC, artist_name
LIMIT 100
