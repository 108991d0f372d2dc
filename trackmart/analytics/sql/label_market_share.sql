WITH totals AS (
    SELECT year(track.release_date)::INT AS release_year, album.label,
           coalesce(sum(stream_count), 0)::BIGINT AS total_streams,
           count(DISTINCT artist_name) AS artists, count(DISTINCT (album_name, artist_name)) AS albums
    FROM staged_tracks AS track JOIN ${warehouse.dim_album} AS album USING (album_name, artist_name)
    WHERE album.label IS NOT NULL AND track.release_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, total_streams / nullif(sum(total_streams) OVER (PARTITION BY release_year), 0) AS share,
       rank() OVER (PARTITION BY release_year ORDER BY total_streams DESC) AS "rank"
FROM totals
