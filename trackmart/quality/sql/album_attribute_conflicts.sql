SELECT album.album_name, album.artist_name, album.label, album.genre,
       count(DISTINCT [track.label]) AS label_values, count(DISTINCT [track.genre]) AS genre_values,
       count(*) AS row_count,
       count(*) FILTER (track.label IS DISTINCT FROM album.label
                        OR track.genre IS DISTINCT FROM album.genre) AS overruled_rows
FROM ${warehouse.dim_album} AS album
JOIN staged_tracks AS track
    ON track.album_name = album.album_name AND track.artist_name IS NOT DISTINCT FROM album.artist_name
GROUP BY 1, 2, 3, 4
HAVING label_values > 1 OR genre_values > 1
