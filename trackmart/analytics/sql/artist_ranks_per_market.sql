SELECT country, artist_name, coalesce(sum(stream_count), 0)::BIGINT AS total_streams,
       rank() OVER (PARTITION BY country ORDER BY total_streams DESC) AS "rank"
FROM staged_tracks
WHERE country IS NOT NULL AND artist_name IS NOT NULL
GROUP BY 1, 2
