SELECT artist_name, sum(stream_count)::BIGINT AS approx_streams,
       (sum(approx_streams) OVER ())::BIGINT AS all_streams
FROM staged_tracks
WHERE artist_name IS NOT NULL AND stream_count > 0
GROUP BY artist_name
QUALIFY approx_streams >= 0.004 * all_streams
