SELECT country, genre, sum(stream_count)::BIGINT AS total_streams,
       total_streams / sum(total_streams) OVER (PARTITION BY country) AS market_share,
       market_share / (sum(total_streams) OVER (PARTITION BY genre) / sum(total_streams) OVER ()) AS lift
FROM staged_tracks
WHERE country IS NOT NULL AND genre IS NOT NULL AND stream_count > 0
GROUP BY 1, 2
